SELECT f.fin_id, f.vendor_id, f.quarter, v.vendor_name, v.category, f.category AS feed_category,
       coalesce(v.category IS NOT NULL AND f.category IS NOT NULL AND v.category <> f.category, false) AS category_mismatch
FROM c_fin f JOIN c_vendors v USING (vendor_id)
