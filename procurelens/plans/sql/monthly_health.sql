m AS (SELECT CAST(date_trunc('month', metric_date) AS DATE) AS month, avg(overall_score) AS a, avg(defect_rate_pct) AS d
      FROM c_perf GROUP BY 1)
SELECT month, round(a, 1) AS avg_score, round(a - lag(a) OVER (ORDER BY month), 2) AS mom_change, round(d, 2) AS avg_defect_rate
FROM m
