m AS (SELECT record_id, record_type, max(last_sync_time) AS last_sync FROM sync_marks WHERE system = 'erp' GROUP BY record_id, record_type),
recs AS (
  SELECT 'vendor' AS record_type, vendor_id AS record_id, last_modified FROM c_vendors
  UNION ALL SELECT 'financial', fin_id, last_modified FROM (SELECT DISTINCT * FROM financials))
SELECT r.record_type, r.record_id, r.last_modified, m.last_sync
FROM recs r LEFT JOIN m USING (record_id, record_type)
WHERE m.last_sync IS NULL OR coalesce(r.last_modified > m.last_sync, false)
