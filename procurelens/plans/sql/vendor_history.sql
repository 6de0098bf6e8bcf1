SELECT vendor_id, CAST(row_number() OVER (PARTITION BY vendor_id ORDER BY metric_date, metric_id) AS INTEGER) AS seq,
       metric_id, metric_date, on_time_pct, defect_rate_pct, quality_score, overall_score
FROM c_perf WHERE vendor_id IN (1000000, 1000001, 1000002)
