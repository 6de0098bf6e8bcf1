names AS (SELECT DISTINCT vendor_id, regexp_replace(unnest(string_split(coalesce(certifications, ''), ',')), '^\s+|\s+$', '', 'g') AS certification
          FROM latest_audit)
SELECT certification, count(*) AS vendors, 100.0 * count(*) / (SELECT count(*) FROM latest_audit) AS share_pct
FROM names WHERE certification <> '' GROUP BY certification
