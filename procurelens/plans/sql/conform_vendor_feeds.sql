SELECT 'vendor_master' AS table_name, (SELECT count(*) FROM vendor_master) AS rows_read,
       (SELECT count(*) FROM vendor_master) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vendor_master)) AS repeats_dropped,
       0 AS quarantined, 0 AS superseded, (SELECT count(*) FROM c_vendors) AS rows_kept
UNION ALL
SELECT 'performance_metrics', (SELECT count(*) FROM performance_metrics),
       (SELECT count(*) FROM performance_metrics) - (SELECT count(*) FROM p_norm),
       (SELECT count(*) FROM p_norm) - (SELECT count(*) FROM p_valid),
       (SELECT count(*) FROM p_valid) - (SELECT count(*) FROM c_perf), (SELECT count(*) FROM c_perf)
UNION ALL
SELECT 'financials', (SELECT count(*) FROM financials),
       (SELECT count(*) FROM financials) - (SELECT count(*) FROM f_norm),
       (SELECT count(*) FROM f_norm) - (SELECT count(*) FROM f_valid),
       (SELECT count(*) FROM f_valid) - (SELECT count(*) FROM c_fin), (SELECT count(*) FROM c_fin)
UNION ALL
SELECT 'risk_assessments', (SELECT count(*) FROM risk_assessments),
       (SELECT count(*) FROM risk_assessments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM risk_assessments)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM risk_assessments)) - (SELECT count(*) FROM c_risk), 0, (SELECT count(*) FROM c_risk)
UNION ALL
SELECT 'audits', (SELECT count(*) FROM audits),
       (SELECT count(*) FROM audits) - (SELECT count(*) FROM (SELECT DISTINCT * FROM audits)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM audits)) - (SELECT count(*) FROM c_audits), 0, (SELECT count(*) FROM c_audits)
UNION ALL
SELECT 'vendor_outcomes', (SELECT count(*) FROM vendor_outcomes),
       (SELECT count(*) FROM vendor_outcomes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vendor_outcomes)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM vendor_outcomes)) - (SELECT count(*) FROM c_outcomes), 0, (SELECT count(*) FROM c_outcomes)
