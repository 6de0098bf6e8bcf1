ev AS (SELECT DISTINCT event_id, alert_id, ts, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action, alert_type, severity, vendor_id, message, actor, notes, recipients FROM alert_events),
raised AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY ts, event_id) AS rn FROM ev WHERE action = 'raised') WHERE rn = 1),
st AS (SELECT alert_id, action AS status FROM (SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY ts DESC, event_id DESC) AS rn FROM ev WHERE action IN ('acknowledged', 'resolved')) WHERE rn = 1),
ack AS (SELECT alert_id, actor, ts FROM (SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY ts DESC, event_id DESC) AS rn FROM ev WHERE action = 'acknowledged') WHERE rn = 1),
res AS (SELECT alert_id, actor, ts, notes FROM (SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY ts DESC, event_id DESC) AS rn FROM ev WHERE action = 'resolved') WHERE rn = 1),
nt AS (SELECT alert_id, max(ts) AS notified_at FROM ev WHERE action = 'notified' GROUP BY alert_id),
rc AS (SELECT alert_id, list_sort(list_distinct(flatten(list(recipients)))) AS recipients FROM ev WHERE action = 'notified' GROUP BY alert_id),
state AS (
  SELECT r.alert_id, r.alert_type,
         CASE lower(regexp_replace(r.severity, '^\s+|\s+$', '', 'g')) WHEN 'high' THEN 'High' WHEN 'medium' THEN 'Medium' WHEN 'low' THEN 'Low' END AS severity,
         r.vendor_id, r.message, r.ts AS raised_at, coalesce(st.status, 'active') AS status,
         ack.actor AS acknowledged_by, ack.ts AS acknowledged_at, res.actor AS resolved_by, res.ts AS resolved_at,
         res.notes AS resolution_notes, nt.notified_at, coalesce(rc.recipients, []) AS recipients
  FROM raised r LEFT JOIN st USING (alert_id) LEFT JOIN ack USING (alert_id) LEFT JOIN res USING (alert_id)
  LEFT JOIN nt USING (alert_id) LEFT JOIN rc USING (alert_id))
,
m AS (SELECT * FROM state WHERE raised_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 30 DAY AND status = 'active')
SELECT alert_id, alert_type, severity, vendor_id, raised_at, status, (SELECT count(*) FROM m) AS total_matching
FROM m ORDER BY raised_at DESC, alert_id DESC LIMIT 50
