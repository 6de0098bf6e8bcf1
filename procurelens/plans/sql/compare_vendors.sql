pairs AS (SELECT * FROM (VALUES (1000000, 1000001), (1000001, 1000002)) t(left_vendor_id, right_vendor_id)),
metrics AS (SELECT * FROM (VALUES ('avg_performance'), ('avg_on_time'), ('avg_quality')) t(metric)),
long AS (
  SELECT vendor_id, 'avg_performance' AS metric, avg_performance AS value FROM scorecard
  UNION ALL SELECT vendor_id, 'avg_on_time', avg_on_time FROM scorecard
  UNION ALL SELECT vendor_id, 'avg_quality', avg_quality FROM scorecard)
SELECT p.left_vendor_id, p.right_vendor_id, m.metric, l.value AS left_value, r.value AS right_value, l.value - r.value AS difference
FROM pairs p CROSS JOIN metrics m
LEFT JOIN long l ON l.vendor_id = p.left_vendor_id AND l.metric = m.metric
LEFT JOIN long r ON r.vendor_id = p.right_vendor_id AND r.metric = m.metric
