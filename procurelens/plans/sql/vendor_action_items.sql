a AS (
  SELECT s.vendor_id,
         CASE WHEN avg_performance IS NULL THEN NULL WHEN avg_performance < 60 THEN 'urgent' WHEN avg_performance < 75 THEN 'improve' ELSE 'maintain' END AS performance_action,
         CASE s.risk_level WHEN 'High' THEN 'mitigate' WHEN 'Medium' THEN 'monitor' END AS risk_action,
         CAST(date_diff('day', DATE '2025-01-01', v.end_date) AS INTEGER) AS days_to_end
  FROM scorecard s JOIN c_vendors v USING (vendor_id))
SELECT vendor_id, performance_action, risk_action, days_to_end,
       coalesce(days_to_end >= 0 AND days_to_end < 90, false) AS renew,
       CAST(DATE '2025-01-01' + INTERVAL 90 DAY AS DATE) AS next_review,
       list_filter([performance_action, risk_action, CASE WHEN coalesce(days_to_end >= 0 AND days_to_end < 90, false) THEN 'renew' END], lambda x: x IS NOT NULL) AS actions
FROM a
