SELECT count(*) AS vendors,
       count(*) FILTER (WHERE s.status = 'Active') AS active_vendors,
       avg(avg_performance) AS mean_performance, avg(avg_on_time) AS mean_on_time,
       avg(avg_defect_rate) AS mean_defect_rate, avg(avg_quality) AS mean_quality,
       count(*) FILTER (WHERE v.risk_level = 'High') AS high_master_vendors,
       CAST(sum(s.contract_value) AS DOUBLE) AS total_contract_value,
       (SELECT CAST(sum(cost_savings) AS DOUBLE) FROM c_fin WHERE vendor_id IN (SELECT vendor_id FROM scorecard)) AS total_savings
FROM scorecard s JOIN c_vendors v USING (vendor_id)
