perf AS (
  SELECT 'performance' AS alert_type, vendor_id, CASE WHEN avg_performance < 60 THEN 'High' ELSE 'Medium' END AS severity,
         avg_performance AS metric_value, CAST(NULL AS DATE) AS due_date
  FROM scorecard WHERE avg_performance IS NULL OR avg_performance < 70 ORDER BY vendor_id LIMIT 20),
hr AS (
  SELECT 'risk' AS alert_type, vendor_id, 'High' AS severity, overall_risk AS metric_value, CAST(NULL AS DATE) AS due_date
  FROM latest_risk WHERE risk_level = 'High' ORDER BY overall_risk DESC NULLS LAST, vendor_id LIMIT 20),
due AS (
  SELECT 'compliance' AS alert_type, vendor_id, 'Medium' AS severity, audit_score AS metric_value, next_audit_date AS due_date
  FROM latest_audit WHERE next_audit_date <= DATE '2025-01-01' + INTERVAL 30 DAY ORDER BY audit_score ASC NULLS LAST, vendor_id LIMIT 20),
al AS (SELECT * FROM perf UNION ALL SELECT * FROM hr UNION ALL SELECT * FROM due)
SELECT substr(sha256(alert_type || '|' || CAST(vendor_id AS VARCHAR) || '|2025-01-01'), 1, 16) AS alert_id,
       alert_type, vendor_id, severity, metric_value, due_date, TIMESTAMP '2025-01-01 00:00:00' AS created_at
FROM al
