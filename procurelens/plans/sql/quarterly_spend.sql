SELECT quarter, CAST(sum(total_spend) AS DOUBLE) AS spend, CAST(sum(cost_savings) AS DOUBLE) AS savings, count(*) AS rows
FROM c_fin GROUP BY quarter
