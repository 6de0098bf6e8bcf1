SELECT vendor_id, audit_date, audit_score, next_audit_date,
       CAST(date_diff('day', DATE '2025-01-01', next_audit_date) AS INTEGER) AS days_until
FROM latest_audit WHERE next_audit_date <= DATE '2025-01-01' + INTERVAL 90 DAY
