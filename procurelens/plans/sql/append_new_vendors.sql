req AS (
  SELECT *, regexp_replace(vendor_name, '^\s+|\s+$', '', 'g') AS tname, regexp_replace(category, '^\s+|\s+$', '', 'g') AS tcat
  FROM vendor_master),
chk AS (
  SELECT *, CASE WHEN tname IS NULL OR tname = '' THEN 'missing name' WHEN tcat IS NULL OR tcat = '' THEN 'missing category' END AS reason
  FROM req),
acc AS (
  SELECT *, (SELECT max(vendor_id) FROM vendor_master) + row_number() OVER (ORDER BY tname COLLATE "C", vendor_id) AS new_id
  FROM chk WHERE reason IS NULL)
SELECT vendor_id AS request_id, true AS accepted, NULL AS reason, new_id AS new_vendor_id, tname AS vendor_name, tcat AS category,
       coalesce(regexp_replace(status, '^\s+|\s+$', '', 'g'), 'Active') AS status,
       coalesce(regexp_replace(risk_level, '^\s+|\s+$', '', 'g'), 'Low') AS risk_level,
       coalesce(contract_value, 0) AS contract_value, coalesce(rating, 0) AS rating,
       coalesce(regexp_replace(country, '^\s+|\s+$', '', 'g'), 'USA') AS country, coalesce(start_date, DATE '2025-01-01') AS start_date
FROM acc
UNION ALL
SELECT vendor_id, false, reason, NULL, vendor_name, category, status, risk_level, contract_value, rating, country, start_date
FROM chk WHERE reason IS NOT NULL
