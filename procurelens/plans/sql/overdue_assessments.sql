SELECT v.vendor_id, v.vendor_name, r.last_assessed, CAST(date_diff('day', r.last_assessed, DATE '2025-01-01') AS INTEGER) AS days_since_assessment
FROM c_vendors v LEFT JOIN (SELECT vendor_id, max(assessment_date) AS last_assessed FROM c_risk GROUP BY vendor_id) r USING (vendor_id)
WHERE r.last_assessed IS NULL OR date_diff('day', r.last_assessed, DATE '2025-01-01') > 90
