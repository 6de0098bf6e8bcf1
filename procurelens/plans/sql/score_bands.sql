SELECT CASE WHEN avg_performance < 60 THEN 'below_60' WHEN avg_performance < 80 THEN '60_to_80' ELSE '80_plus' END AS band,
       count(*) AS vendors, CAST(sum(contract_value) AS DOUBLE) AS contract_value, avg(avg_performance) AS mean_score
FROM scorecard WHERE avg_performance IS NOT NULL GROUP BY 1
