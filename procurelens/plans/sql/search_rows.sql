SELECT * FROM vendor_master m
WHERE EXISTS (SELECT 1 FROM (SELECT unnest([
  CAST(vendor_id AS VARCHAR), vendor_name, category, email, phone, CAST(contract_value AS VARCHAR),
  CAST(start_date AS VARCHAR), CAST(end_date AS VARCHAR), status, risk_level, country, CAST(rating AS VARCHAR)]) AS v)
  WHERE contains(lower(v), 'freight'))
