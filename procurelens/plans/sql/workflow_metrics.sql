cases AS (SELECT workflow, case_id, min(started_at) AS s, max(ended_at) AS e, count(*) FILTER (WHERE ended_at IS NULL) AS open_steps
          FROM workflow_log GROUP BY ALL),
pc AS (SELECT workflow, count(*) AS cases,
              avg(CASE WHEN open_steps = 0 THEN (epoch_us(e) - epoch_us(s)) / 3.6e9 END) AS mean_case_hours FROM cases GROUP BY workflow),
lastap AS (SELECT workflow, case_id, status FROM (
             SELECT *, row_number() OVER (PARTITION BY workflow, case_id ORDER BY started_at DESC, run_id DESC) AS rn
             FROM workflow_log WHERE step = 'approval') WHERE rn = 1),
decided AS (SELECT DISTINCT workflow, case_id FROM workflow_log WHERE step = 'approval' AND status IN ('approved', 'rejected')),
ar AS (SELECT d.workflow, count(*) FILTER (WHERE l.status = 'approved') / count(*) AS approval_rate
       FROM decided d JOIN lastap l USING (workflow, case_id) GROUP BY d.workflow),
wl AS (SELECT workflow, count(*) FILTER (WHERE ended_at IS NOT NULL AND epoch_us(ended_at) - epoch_us(started_at) <= 72 * CAST(3600000000 AS BIGINT))
                 / nullif(count(*) FILTER (WHERE ended_at IS NOT NULL), 0) AS within_limit_share
       FROM workflow_log GROUP BY workflow)
SELECT pc.workflow, pc.cases, pc.mean_case_hours, ar.approval_rate, wl.within_limit_share
FROM pc LEFT JOIN ar USING (workflow) LEFT JOIN wl USING (workflow)
