SELECT v.vendor_id, e.last_updated AT TIME ZONE 'UTC' AS last_updated
FROM c_vendors v LEFT JOIN (SELECT vendor_id, max(last_updated) AS last_updated FROM enrichment_feed GROUP BY vendor_id) e USING (vendor_id)
WHERE e.last_updated IS NULL OR e.last_updated < TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 30 DAY
