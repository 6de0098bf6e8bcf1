r AS (SELECT DISTINCT metric_id, recorded_at AT TIME ZONE 'UTC' AS t, overall_score, on_time_pct FROM (SELECT DISTINCT * FROM performance_metrics)),
d AS (SELECT 'day' AS granularity, date_trunc('day', t) AS window_start, date_trunc('day', t) + INTERVAL 1 DAY AS window_end, overall_score, on_time_pct FROM r
      UNION ALL
      SELECT 'week', date_trunc('week', t), date_trunc('week', t) + INTERVAL 7 DAY, overall_score, on_time_pct FROM r)
SELECT granularity, window_start, window_end, count(*) AS readings, avg(overall_score) AS mean_score, avg(on_time_pct) AS mean_on_time
FROM d GROUP BY ALL
