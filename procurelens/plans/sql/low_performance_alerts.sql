SELECT vendor_id, vendor_name, avg_performance,
       CASE WHEN coalesce(avg_performance, 0) < 60 THEN 'High' ELSE 'Medium' END AS severity
FROM scorecard WHERE coalesce(avg_performance, 0) < 70 ORDER BY vendor_id LIMIT 5
