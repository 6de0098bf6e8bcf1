lv AS (
  SELECT issue_id, opened_at,
         CASE WHEN system_outage = 1 OR compliance_breach = 1 OR safety_risk = 1 OR coalesce(financial_impact > 100000, false) THEN 'Critical'
              WHEN performance_breach = 1 OR multi_stakeholder = 1 OR coalesce(financial_impact > 50000, false) THEN 'High'
              WHEN single_process = 1 OR customer_impact = 1 OR coalesce(financial_impact > 10000, false) THEN 'Medium'
              ELSE 'Low' END AS level
  FROM issue_tickets),
h AS (
  SELECT *, CASE level WHEN 'Critical' THEN 1 WHEN 'High' THEN 4 WHEN 'Medium' THEN 8 ELSE 24 END AS respond_hours,
            CASE level WHEN 'Critical' THEN 4 WHEN 'High' THEN 24 WHEN 'Medium' THEN 72 ELSE 168 END AS resolve_hours
  FROM lv)
SELECT issue_id, level, CAST(respond_hours AS INTEGER) AS respond_hours, CAST(resolve_hours AS INTEGER) AS resolve_hours,
       opened_at + to_hours(respond_hours) AS respond_by, opened_at + to_hours(resolve_hours) AS resolve_by
FROM h
