SELECT vendor_id, avg_performance, risk_level,
       list_filter([CASE WHEN avg_performance < 60 THEN 'low_score' END, CASE WHEN risk_level = 'High' THEN 'high_risk' END], lambda x: x IS NOT NULL) AS reasons
FROM scorecard WHERE avg_performance < 60 OR risk_level = 'High'
