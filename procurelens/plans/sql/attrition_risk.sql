SELECT vendor_id, risk_level, s AS attrition_score,
       CASE WHEN s IS NULL THEN NULL WHEN s > 70 THEN 'High' WHEN s > 40 THEN 'Medium' ELSE 'Low' END AS attrition_level
FROM (SELECT vendor_id, risk_level,
             least(100, (100 - avg_performance) * CASE risk_level WHEN 'High' THEN 1.3 WHEN 'Low' THEN 0.7 ELSE 1.0 END) AS s
      FROM scorecard)
