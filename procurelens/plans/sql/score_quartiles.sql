SELECT category, count(*) AS vendors, min(avg_performance) AS min_score,
       quantile_cont(avg_performance, 0.25) AS q1, quantile_cont(avg_performance, 0.5) AS median,
       quantile_cont(avg_performance, 0.75) AS q3, max(avg_performance) AS max_score
FROM scorecard WHERE avg_performance IS NOT NULL AND category IS NOT NULL GROUP BY category
