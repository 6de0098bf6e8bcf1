marks AS (SELECT record_id, system, max(last_sync_time) AS last_sync FROM sync_marks WHERE record_type = 'vendor' GROUP BY ALL),
sel AS (SELECT v.vendor_id AS record_id, s.system FROM c_vendors v CROSS JOIN (VALUES ('erp'), ('crm')) s(system)
        LEFT JOIN marks m ON m.record_id = v.vendor_id AND m.system = s.system
        WHERE (m.last_sync IS NULL OR coalesce(v.last_modified > m.last_sync, false))
          AND NOT EXISTS (SELECT 1 FROM sync_marks d WHERE d.record_type = 'vendor' AND d.record_id = v.vendor_id AND d.system = s.system
                          AND d.last_sync_time = TIMESTAMP '2025-01-01 00:00:00'))
SELECT record_id, 'vendor' AS record_type, system, TIMESTAMP '2025-01-01 00:00:00' AS last_sync_time, 'success' AS sync_status FROM sel
