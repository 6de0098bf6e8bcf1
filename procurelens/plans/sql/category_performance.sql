SELECT category, count(*) AS vendors, avg(avg_performance) AS mean_performance
FROM scorecard WHERE category IS NOT NULL GROUP BY category
