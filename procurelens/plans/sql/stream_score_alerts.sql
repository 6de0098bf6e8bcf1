s AS (
  SELECT vendor_id, metric_date, metric_id, recorded_at,
         round(0.4 * coalesce(on_time_pct, 0) + 0.4 * coalesce(quality_score, 0) + 0.2 * (100 - 10 * coalesce(defect_rate_pct, 0)), 2) AS score
  FROM (SELECT DISTINCT * FROM performance_metrics) WHERE vendor_id IN (SELECT vendor_id FROM vendor_master)),
q AS (SELECT *, CASE WHEN score < 60 THEN 'High' ELSE 'Medium' END AS severity FROM s WHERE score < 70)
SELECT vendor_id, metric_date, severity, score, metric_id AS first_metric_id, recorded_at AS first_recorded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY vendor_id, metric_date, severity ORDER BY recorded_at, metric_id) AS rn FROM q)
WHERE rn = 1
