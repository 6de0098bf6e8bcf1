SELECT vendor_id, component, score, assessment_date FROM (
  SELECT vendor_id, assessment_date, 'financial' AS component, financial_risk AS score FROM latest_risk
  UNION ALL SELECT vendor_id, assessment_date, 'operational', operational_risk FROM latest_risk
  UNION ALL SELECT vendor_id, assessment_date, 'compliance', compliance_risk FROM latest_risk
  UNION ALL SELECT vendor_id, assessment_date, 'geopolitical', geopolitical_risk FROM latest_risk
  UNION ALL SELECT vendor_id, assessment_date, 'cyber', cyber_risk FROM latest_risk)
WHERE score IS NOT NULL
