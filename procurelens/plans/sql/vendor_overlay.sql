SELECT vendor_id, vendor_name, email, phone, category, status, risk_level, contract_value, rating, start_date AS join_date, country, 'primary' AS source
FROM vendor_master
UNION ALL
SELECT vendor_id, name, email, phone, category, status, risk_level, contract_value, rating, join_date, country, 'fallback'
FROM stored_vendors s WHERE NOT EXISTS (SELECT 1 FROM vendor_master v WHERE v.vendor_id = s.vendor_id)
