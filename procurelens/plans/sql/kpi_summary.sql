SELECT (SELECT count(*) FROM c_vendors) AS total_vendors,
       (SELECT count(*) FILTER (WHERE status = 'Active') FROM c_vendors) AS active_vendors,
       (SELECT round(avg(overall_score), 1) FROM c_perf) AS avg_score,
       (SELECT count(*) FILTER (WHERE risk_level = 'High') FROM latest_risk) AS high_risk_vendors,
       (SELECT CAST(sum(contract_value) AS DOUBLE) FROM c_vendors) AS total_contract_value,
       (SELECT CAST(sum(cost_savings) AS DOUBLE) FROM c_fin) AS total_savings
