lv AS (
  SELECT *,
         CASE WHEN system_outage = 1 OR compliance_breach = 1 OR safety_risk = 1 OR coalesce(financial_impact > 100000, false) THEN 'Critical'
              WHEN performance_breach = 1 OR multi_stakeholder = 1 OR coalesce(financial_impact > 50000, false) THEN 'High'
              WHEN single_process = 1 OR customer_impact = 1 OR coalesce(financial_impact > 10000, false) THEN 'Medium'
              ELSE 'Low' END AS level
  FROM issue_tickets),
rb AS (
  SELECT *, opened_at + to_hours(CASE level WHEN 'Critical' THEN 1 WHEN 'High' THEN 4 WHEN 'Medium' THEN 8 ELSE 24 END) AS respond_by,
         lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) NOT IN ('resolved', 'closed') AS is_open,
         TIMESTAMPTZ '2025-01-01 00:00:00+00' AS now_ts
  FROM lv),
rs AS (
  SELECT issue_id, vendor_id,
         list_filter([
           CASE WHEN level = 'Critical' THEN 'critical' END,
           CASE WHEN coalesce(impact_score >= 8, false) THEN 'high_impact' END,
           CASE WHEN coalesce(CASE WHEN responded_at IS NOT NULL THEN responded_at > respond_by ELSE now_ts > respond_by END, false) THEN 'response_missed' END,
           CASE WHEN is_open AND epoch_us(now_ts) - epoch_us(opened_at) > CAST(86400000000 AS BIGINT) THEN 'open_over_24h' END
         ], lambda x: x IS NOT NULL) AS reasons,
         (epoch_us(coalesce(resolved_at, now_ts)) - epoch_us(opened_at)) / 3.6e9 AS hours
  FROM rb)
SELECT issue_id, vendor_id, reasons, hours,
       CAST(CASE WHEN hours < 4 THEN 1 WHEN hours < 8 THEN 2 WHEN hours < 24 THEN 3 ELSE 4 END AS INTEGER) AS escalation_level
FROM rs WHERE len(reasons) > 0
