raised AS (
  SELECT alert_id, alert_type, vendor_id, CAST(date_trunc('quarter', ts AT TIME ZONE 'UTC') AS DATE) AS quarter,
         CASE lower(regexp_replace(severity, '^\s+|\s+$', '', 'g')) WHEN 'high' THEN 'High' WHEN 'medium' THEN 'Medium' WHEN 'low' THEN 'Low' END AS severity
  FROM alert_events WHERE lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) = 'raised'
  QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY ts, event_id) = 1),
flagged AS (SELECT *, coalesce(churned = 1, false) OR coalesce(escalation_flag = 1, false) OR coalesce(sla_breach_flag = 1, false) AS trouble FROM c_outcomes),
followed AS (
  SELECT r.*, (SELECT outcome_id FROM flagged o WHERE o.vendor_id = r.vendor_id AND o.quarter > r.quarter ORDER BY o.quarter, o.outcome_id LIMIT 1) AS outcome_id
  FROM raised r),
totals AS (SELECT count(*) AS n, count(*) FILTER (trouble) AS t FROM flagged)
SELECT alert_type, severity, count(*) AS alerts, count(f.outcome_id) AS reviewed, count(*) FILTER (trouble) AS troubled,
       100.0 * count(*) FILTER (trouble) / nullif(count(f.outcome_id), 0) AS trouble_rate,
       (SELECT 100.0 * t / nullif(n, 0) FROM totals) AS base_rate,
       100.0 * count(DISTINCT f.outcome_id) FILTER (trouble) / nullif((SELECT t FROM totals), 0) AS caught_rate
FROM followed f LEFT JOIN flagged o ON o.outcome_id = f.outcome_id
GROUP BY alert_type, severity
