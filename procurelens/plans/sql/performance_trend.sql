SELECT metric_date, avg(overall_score) AS mean_score, avg(on_time_pct) AS mean_on_time,
       avg(defect_rate_pct) AS mean_defect_rate, count(*) AS readings
FROM c_perf GROUP BY metric_date
