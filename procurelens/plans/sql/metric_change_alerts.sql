vals AS (
  SELECT vendor_id, 'performance' AS metric, overall_score AS v, metric_date AS d, metric_id AS i, 70.0 AS threshold, false AS hb FROM c_perf WHERE overall_score IS NOT NULL
  UNION ALL SELECT vendor_id, 'compliance', audit_score, audit_date, compliance_id, 70.0, false FROM c_audits WHERE audit_score IS NOT NULL
  UNION ALL SELECT vendor_id, 'risk', overall_risk, assessment_date, risk_id, 60.0, true FROM c_risk WHERE overall_risk IS NOT NULL),
rk AS (SELECT *, row_number() OVER (PARTITION BY vendor_id, metric ORDER BY d DESC, i DESC) AS rn FROM vals),
cp AS (SELECT c.vendor_id, c.metric, c.v AS current_value, p.v AS previous_value, c.threshold, c.hb
       FROM rk c LEFT JOIN rk p ON p.vendor_id = c.vendor_id AND p.metric = c.metric AND p.rn = 2 WHERE c.rn = 1),
ch AS (SELECT *,
         CASE WHEN previous_value IS NULL THEN NULL WHEN previous_value = 0 THEN (CASE WHEN current_value = 0 THEN 0.0 ELSE 100.0 END)
              ELSE round(100 * (current_value - previous_value) / previous_value, 1) END AS change_pct,
         CASE WHEN threshold = 0 THEN 0.0
              WHEN (CASE WHEN hb THEN current_value - threshold ELSE threshold - current_value END) > 0
                THEN 100 * (CASE WHEN hb THEN current_value - threshold ELSE threshold - current_value END) / threshold
              ELSE 0.0 END AS gap_pct
       FROM cp),
sv AS (SELECT *, CASE WHEN hb THEN -change_pct ELSE change_pct END AS adverse FROM ch),
sv2 AS (SELECT *, CASE WHEN coalesce(adverse <= -20, false) OR gap_pct > 30 THEN 'critical'
                       WHEN coalesce(adverse <= -10, false) OR gap_pct > 10 THEN 'warning' ELSE 'info' END AS severity FROM sv)
SELECT vendor_id, metric, current_value, previous_value, threshold, change_pct, gap_pct, severity,
       CASE severity WHEN 'critical' THEN 'immediate' WHEN 'warning' THEN '48 hours' ELSE 'this week' END AS action_window
FROM sv2
