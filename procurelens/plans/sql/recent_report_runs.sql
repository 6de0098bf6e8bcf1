SELECT run_id, case_id AS schedule_name, step AS report_type, started_at AT TIME ZONE 'UTC' AS generation_time,
       coalesce(status = 'success', false) AS success, detail AS error_message
FROM workflow_log
WHERE workflow = 'report_schedule' AND started_at > TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 30 DAY
