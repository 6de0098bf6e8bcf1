SELECT vendor_id, CAST(recency AS INTEGER) AS recency, metric_id, metric_date, overall_score FROM (
  SELECT *, row_number() OVER (PARTITION BY vendor_id ORDER BY metric_date DESC, metric_id DESC) AS recency FROM c_perf)
WHERE recency <= 6
