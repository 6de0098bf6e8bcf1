SELECT l.vendor_id, l.metric_date AS latest_date, l.overall_score AS latest_score, l.quality_score AS latest_quality,
       m.mean_score
FROM (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY vendor_id ORDER BY metric_date DESC, metric_id DESC) AS rn FROM c_perf) WHERE rn = 1) l
JOIN (SELECT vendor_id, avg(overall_score) AS mean_score FROM c_perf GROUP BY vendor_id) m USING (vendor_id)
