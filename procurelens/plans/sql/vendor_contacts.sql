SELECT 'vendor_' || CAST(vendor_id AS VARCHAR) AS contact_key, vendor_id,
       regexp_replace(vendor_name, '^\s+|\s+$', '', 'g') AS name,
       regexp_replace(email, '^\s+|\s+$', '', 'g') AS email, phone,
       (SELECT category FROM c_vendors c WHERE c.vendor_id = m.vendor_id) AS company_category
FROM vendor_master m
WHERE regexp_replace(email, '^\s+|\s+$', '', 'g') <> ''
