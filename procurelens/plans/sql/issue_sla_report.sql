classed AS (
  SELECT *, CAST(date_trunc('month', opened_at AT TIME ZONE 'UTC') AS DATE) AS month,
         CASE WHEN system_outage = 1 OR compliance_breach = 1 OR safety_risk = 1 OR coalesce(financial_impact > 100000, false) THEN 'Critical'
              WHEN performance_breach = 1 OR multi_stakeholder = 1 OR coalesce(financial_impact > 50000, false) THEN 'High'
              WHEN single_process = 1 OR customer_impact = 1 OR coalesce(financial_impact > 10000, false) THEN 'Medium'
              ELSE 'Low' END AS level
  FROM issue_tickets),
due AS (
  SELECT *, opened_at + to_hours(CASE level WHEN 'Critical' THEN 1 WHEN 'High' THEN 4 WHEN 'Medium' THEN 8 ELSE 24 END) AS respond_by,
         opened_at + to_hours(CASE level WHEN 'Critical' THEN 4 WHEN 'High' THEN 24 WHEN 'Medium' THEN 72 ELSE 168 END) AS resolve_by
  FROM classed),
counted AS (
  SELECT month, level, count(*) AS issues,
         count(*) FILTER (responded_at <= respond_by) AS responded_in_time,
         count(*) FILTER (responded_at > respond_by OR (responded_at IS NULL AND respond_by < TIMESTAMPTZ '2025-01-01 00:00:00+00')) AS response_missed,
         count(*) FILTER (resolved_at <= resolve_by) AS resolved_in_time,
         count(*) FILTER (resolved_at > resolve_by OR (resolved_at IS NULL AND resolve_by < TIMESTAMPTZ '2025-01-01 00:00:00+00')) AS resolution_missed,
         median((epoch_us(resolved_at) - epoch_us(opened_at)) / 3.6e9) AS median_resolve_hours
  FROM due GROUP BY month, level)
SELECT *, 100.0 * responded_in_time / nullif(responded_in_time + response_missed, 0) AS response_rate,
       100.0 * resolved_in_time / nullif(resolved_in_time + resolution_missed, 0) AS resolution_rate
FROM counted
