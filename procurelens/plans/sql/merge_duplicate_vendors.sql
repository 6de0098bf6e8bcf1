overlay AS (
  SELECT vendor_id, vendor_name, email, phone, category, status, risk_level, contract_value, rating, start_date AS join_date, country, 0 AS later FROM vendor_master
  UNION ALL
  SELECT vendor_id, name, email, phone, category, status, risk_level, contract_value, rating, join_date, country, 1
  FROM stored_vendors WHERE vendor_id NOT IN (SELECT vendor_id FROM vendor_master WHERE vendor_id IS NOT NULL)),
plain AS (
  SELECT vendor_id, nullif(trim(lower(regexp_replace(vendor_name, '\s+', ' ', 'g'))), '') AS n, nullif(trim(lower(regexp_replace(email, '\s+', ' ', 'g'))), '') AS e,
         nullif(trim(lower(regexp_replace(phone, '\s+', ' ', 'g'))), '') AS p
  FROM overlay),
links AS (SELECT a.vendor_id AS a, b.vendor_id AS b FROM plain a JOIN plain b ON a.n = b.n AND a.vendor_id <> b.vendor_id AND (a.e = b.e OR a.p = b.p)),
survivor AS (
  SELECT a AS vendor_id, min(b) AS kept
  FROM (WITH RECURSIVE r AS (SELECT vendor_id AS a, vendor_id AS b FROM overlay UNION SELECT r.a, l.b FROM r JOIN links l ON l.a = r.b) SELECT * FROM r)
  GROUP BY a),
facts AS (
  SELECT vendor_id FROM (SELECT DISTINCT * FROM performance_metrics) UNION ALL SELECT vendor_id FROM (SELECT DISTINCT * FROM financials)
  UNION ALL SELECT vendor_id FROM (SELECT DISTINCT * FROM risk_assessments) UNION ALL SELECT vendor_id FROM (SELECT DISTINCT * FROM audits)
  UNION ALL SELECT vendor_id FROM (SELECT DISTINCT * FROM vendor_outcomes)),
counted AS (SELECT kept, count(*) AS fact_rows FROM facts JOIN survivor USING (vendor_id) GROUP BY kept),
merged AS (
  SELECT kept AS vendor_id, list_sort(list(DISTINCT vendor_id)) AS merged_ids,
         first(vendor_name ORDER BY later, vendor_id) FILTER (regexp_matches(vendor_name, '\S')) AS vendor_name,
         first(email ORDER BY later, vendor_id) FILTER (regexp_matches(email, '\S')) AS email,
         first(phone ORDER BY later, vendor_id) FILTER (regexp_matches(phone, '\S')) AS phone,
         first(category ORDER BY later, vendor_id) FILTER (regexp_matches(category, '\S')) AS category,
         first(status ORDER BY later, vendor_id) FILTER (regexp_matches(status, '\S')) AS status,
         first(risk_level ORDER BY later, vendor_id) FILTER (regexp_matches(risk_level, '\S')) AS risk_level,
         first(contract_value ORDER BY later, vendor_id) FILTER (contract_value IS NOT NULL) AS contract_value,
         first(rating ORDER BY later, vendor_id) FILTER (rating IS NOT NULL) AS rating,
         first(join_date ORDER BY later, vendor_id) FILTER (join_date IS NOT NULL) AS join_date,
         first(country ORDER BY later, vendor_id) FILTER (regexp_matches(country, '\S')) AS country
  FROM overlay JOIN survivor USING (vendor_id) GROUP BY kept)
SELECT m.*, coalesce(fact_rows, 0) AS fact_rows FROM merged m LEFT JOIN counted c ON c.kept = m.vendor_id
