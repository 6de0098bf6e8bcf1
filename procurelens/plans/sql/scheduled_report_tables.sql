SELECT 'vendor' AS report_type, count(*) AS record_count, coalesce(sum(coalesce(CAST(contract_value AS DOUBLE), 0)), 0) AS value_total,
       avg(coalesce(CAST(contract_value AS DOUBLE), 0)) AS value_mean FROM c_vendors
UNION ALL SELECT 'performance', count(*), coalesce(sum(coalesce(overall_score, 0)), 0), avg(coalesce(overall_score, 0)) FROM c_perf
UNION ALL SELECT 'financial', count(*), coalesce(sum(coalesce(CAST(total_spend AS DOUBLE), 0)), 0), avg(coalesce(CAST(total_spend AS DOUBLE), 0)) FROM c_fin
UNION ALL SELECT 'risk', count(*), coalesce(sum(coalesce(overall_risk, 0)), 0), avg(coalesce(overall_risk, 0)) FROM c_risk
UNION ALL SELECT 'compliance', count(*), coalesce(sum(coalesce(audit_score, 0)), 0), avg(coalesce(audit_score, 0)) FROM c_audits
