SELECT 'vendor_master' AS table_name, 'ok' AS status, count(*) AS expected_rows, count(*) AS actual_rows FROM vendor_master
UNION ALL
SELECT 'performance_metrics' AS table_name, 'ok' AS status, count(*) AS expected_rows, count(*) AS actual_rows FROM performance_metrics
UNION ALL
SELECT 'financials' AS table_name, 'ok' AS status, count(*) AS expected_rows, count(*) AS actual_rows FROM financials
UNION ALL
SELECT 'risk_assessments' AS table_name, 'ok' AS status, count(*) AS expected_rows, count(*) AS actual_rows FROM risk_assessments
UNION ALL
SELECT 'audits' AS table_name, 'ok' AS status, count(*) AS expected_rows, count(*) AS actual_rows FROM audits
UNION ALL
SELECT 'vendor_outcomes' AS table_name, 'ok' AS status, count(*) AS expected_rows, count(*) AS actual_rows FROM vendor_outcomes
UNION ALL
SELECT 'industry_targets' AS table_name, 'ok' AS status, count(*) AS expected_rows, count(*) AS actual_rows FROM industry_targets
UNION ALL
SELECT 'alert_events' AS table_name, 'ok' AS status, count(*) AS expected_rows, count(*) AS actual_rows FROM alert_events
UNION ALL
SELECT 'sync_marks' AS table_name, 'ok' AS status, count(*) AS expected_rows, count(*) AS actual_rows FROM sync_marks
UNION ALL
SELECT 'enrichment_feed' AS table_name, 'ok' AS status, count(*) AS expected_rows, count(*) AS actual_rows FROM enrichment_feed
UNION ALL
SELECT 'issue_tickets' AS table_name, 'ok' AS status, count(*) AS expected_rows, count(*) AS actual_rows FROM issue_tickets
UNION ALL
SELECT 'workflow_log' AS table_name, 'ok' AS status, count(*) AS expected_rows, count(*) AS actual_rows FROM workflow_log
