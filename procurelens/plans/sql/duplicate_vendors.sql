overlay AS (
  SELECT vendor_id, vendor_name, email, phone, 'primary' AS source FROM vendor_master
  UNION ALL
  SELECT vendor_id, name, email, phone, 'fallback' FROM stored_vendors WHERE vendor_id NOT IN (SELECT vendor_id FROM vendor_master WHERE vendor_id IS NOT NULL)),
plain AS (
  SELECT *, nullif(trim(lower(regexp_replace(vendor_name, '\s+', ' ', 'g'))), '') AS n, nullif(trim(lower(regexp_replace(email, '\s+', ' ', 'g'))), '') AS e,
         nullif(trim(lower(regexp_replace(phone, '\s+', ' ', 'g'))), '') AS p
  FROM overlay),
links AS (SELECT a.vendor_id AS a, b.vendor_id AS b FROM plain a JOIN plain b ON a.n = b.n AND a.vendor_id <> b.vendor_id AND (a.e = b.e OR a.p = b.p)),
reached AS (
  SELECT a AS vendor_id, min(b) AS group_id
  FROM (WITH RECURSIVE r AS (SELECT a, a AS b FROM links UNION SELECT r.a, l.b FROM r JOIN links l ON l.a = r.b) SELECT * FROM r)
  GROUP BY a)
SELECT vendor_id, vendor_name, source, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM overlay JOIN reached USING (vendor_id)
