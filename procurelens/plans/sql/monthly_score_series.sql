r AS (SELECT vendor_id, CAST(date_trunc('month', metric_date) AS DATE) AS month, overall_score FROM c_perf WHERE overall_score IS NOT NULL)
SELECT vendor_id, month, avg(overall_score) AS mean_score, count(*) AS readings FROM r GROUP BY vendor_id, month
UNION ALL
SELECT NULL, month, avg(overall_score), count(*) FROM r GROUP BY month
