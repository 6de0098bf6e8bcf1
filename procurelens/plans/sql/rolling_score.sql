SELECT metric_id, vendor_id, metric_date, overall_score,
       round(avg(overall_score) OVER (PARTITION BY vendor_id ORDER BY metric_date, metric_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 1) AS rolling_score
FROM c_perf
