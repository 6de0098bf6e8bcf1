both_sides AS (
  SELECT m.vendor_id, u.*
  FROM vendor_master m JOIN stored_vendors s USING (vendor_id), LATERAL (VALUES
    ('vendor_name', m.vendor_name, s.name, true), ('email', m.email, s.email, true), ('phone', m.phone, s.phone, true), ('category', m.category, s.category, true),
    ('status', m.status, s.status, true), ('risk_level', m.risk_level, s.risk_level, true), ('country', m.country, s.country, true),
    ('contract_value', CAST(m.contract_value AS VARCHAR), CAST(s.contract_value AS VARCHAR), false),
    ('rating', printf('%.2f', m.rating), printf('%.2f', s.rating), false),
    ('join_date', CAST(m.start_date AS VARCHAR), CAST(s.join_date AS VARCHAR), false)) u(field, file_value, stored_value, is_text))
SELECT vendor_id, field, file_value, stored_value FROM both_sides
WHERE CASE WHEN is_text THEN nullif(lower(regexp_replace(file_value, '^\s+|\s+$', '', 'g')), '') IS DISTINCT FROM nullif(lower(regexp_replace(stored_value, '^\s+|\s+$', '', 'g')), '')
           ELSE file_value IS DISTINCT FROM stored_value END
