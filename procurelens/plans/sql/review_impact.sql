steps AS (SELECT * FROM workflow_log WHERE workflow = 'performance_review'),
closing AS (
  SELECT case_id, vendor_id, status AS decision, CAST(ended_at AT TIME ZONE 'UTC' AS DATE) AS closed_on
  FROM steps WHERE step = 'approval' AND ended_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY ended_at DESC, run_id DESC) = 1),
cases AS (
  SELECT c.*, (SELECT CAST(min(started_at) AT TIME ZONE 'UTC' AS DATE) FROM steps s WHERE s.case_id = c.case_id) AS opened_on
  FROM closing c WHERE vendor_id IN (SELECT vendor_id FROM c_vendors)),
scored AS (
  SELECT c.*,
         (SELECT avg(overall_score) FROM c_perf p WHERE p.vendor_id = c.vendor_id AND p.metric_date BETWEEN c.opened_on - 90 AND c.opened_on - 1) AS score_before,
         (SELECT avg(overall_score) FROM c_perf p WHERE p.vendor_id = c.vendor_id AND p.metric_date BETWEEN c.closed_on + 1 AND c.closed_on + 90) AS score_after
  FROM cases c),
changed AS (SELECT *, round(100 * (score_after - score_before) / nullif(score_before, 0), 4) AS improvement_pct FROM scored)
SELECT case_id, vendor_id, decision, opened_on, closed_on, score_before, score_after, improvement_pct, improvement_pct >= 10 AS target_met FROM changed
