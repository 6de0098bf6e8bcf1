d AS (SELECT DISTINCT * FROM sync_marks),
g AS (
  SELECT system, NULL AS record_type, max(last_sync_time) AS last_sync, count(*) AS records,
         count(*) FILTER (WHERE sync_status = 'success') AS successes FROM d GROUP BY system
  UNION ALL
  SELECT system, record_type, max(last_sync_time), count(*), count(*) FILTER (WHERE sync_status = 'success')
  FROM d GROUP BY system, record_type)
SELECT system, record_type, last_sync, records, successes, successes / greatest(records, 1) AS success_rate FROM g
