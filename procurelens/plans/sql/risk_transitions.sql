SELECT risk_id, vendor_id, assessment_date, risk_level, prev_level,
       CASE WHEN risk_level = 'High' AND prev_level IN ('Low', 'Medium') THEN 'ESCALATED'
            WHEN risk_level = 'Low' AND prev_level IN ('High', 'Medium') THEN 'IMPROVED' ELSE 'STABLE' END AS transition
FROM (SELECT *, lag(risk_level) OVER (PARTITION BY vendor_id ORDER BY assessment_date, risk_id) AS prev_level FROM c_risk)
