SELECT risk_id, vendor_id, assessment_date, computed_risk,
       CASE WHEN computed_risk IS NULL THEN NULL WHEN computed_risk >= 65 THEN 'High' WHEN computed_risk >= 35 THEN 'Medium' ELSE 'Low' END AS computed_level,
       risk_level AS stored_level,
       coalesce(CASE WHEN computed_risk IS NULL THEN NULL WHEN computed_risk >= 65 THEN 'High' WHEN computed_risk >= 35 THEN 'Medium' ELSE 'Low' END = risk_level, false) AS agrees
FROM (SELECT *, round((financial_risk + operational_risk + compliance_risk) / 3, 2) AS computed_risk FROM c_risk)
