a AS (SELECT DISTINCT * FROM performance_metrics)
SELECT metric_id, vendor_id, metric_date, coalesce(on_time_pct, 0) AS on_time_pct, coalesce(defect_rate_pct, 0) AS defect_rate_pct,
       coalesce(quality_score, 0) AS quality_score,
       round(0.4 * coalesce(on_time_pct, 0) + 0.4 * coalesce(quality_score, 0) + 0.2 * (100 - 10 * coalesce(defect_rate_pct, 0)), 2) AS overall_score
FROM a WHERE vendor_id IN (SELECT vendor_id FROM vendor_master) AND metric_date IS NOT NULL
