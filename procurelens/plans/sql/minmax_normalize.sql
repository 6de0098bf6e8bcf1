SELECT vendor_id,
  (avg_performance - (SELECT min(avg_performance) FROM scorecard)) / ((SELECT max(avg_performance) FROM scorecard) - (SELECT min(avg_performance) FROM scorecard) + 1e-9) AS norm_performance,
  (avg_on_time - (SELECT min(avg_on_time) FROM scorecard)) / ((SELECT max(avg_on_time) FROM scorecard) - (SELECT min(avg_on_time) FROM scorecard) + 1e-9) AS norm_on_time,
  (avg_quality - (SELECT min(avg_quality) FROM scorecard)) / ((SELECT max(avg_quality) FROM scorecard) - (SELECT min(avg_quality) FROM scorecard) + 1e-9) AS norm_quality,
  (avg_defect_rate - (SELECT min(avg_defect_rate) FROM scorecard)) / ((SELECT max(avg_defect_rate) FROM scorecard) - (SELECT min(avg_defect_rate) FROM scorecard) + 1e-9) AS norm_defect_rate
FROM scorecard
