reviews AS (
  SELECT CAST(unnest(generate_series(DATE '2022-04-01', DATE '2025-01-01', INTERVAL 3 MONTH)) AS DATE) AS reviewed_on
),
known_p AS (SELECT * FROM reviews JOIN p_valid ON recorded_at < reviewed_on),
scores AS (
  SELECT reviewed_on, CAST(date_trunc('quarter', metric_date) AS DATE) AS quarter, count(*) AS readings, avg(overall_score) AS mean_score
  FROM known_p
  WHERE NOT (coalesce(source = 'stored', false)
             AND (reviewed_on, vendor_id) IN (SELECT (reviewed_on, vendor_id) FROM known_p WHERE source = 'file'))
  GROUP BY ALL
),
known_f AS (
  SELECT *, row_number() OVER (PARTITION BY reviewed_on, vendor_id, quarter ORDER BY last_modified DESC, fin_id DESC) AS newest
  FROM reviews JOIN f_valid ON last_modified < reviewed_on
),
bills AS (
  SELECT reviewed_on, quarter, count(*) AS vendors_billed, CAST(sum(total_spend) AS DOUBLE) AS spend, CAST(sum(cost_savings) AS DOUBLE) AS savings
  FROM known_f WHERE newest = 1 GROUP BY ALL
)
SELECT reviewed_on, quarter, coalesce(readings, 0) AS readings, mean_score, coalesce(vendors_billed, 0) AS vendors_billed, spend, savings
FROM scores FULL JOIN bills USING (reviewed_on, quarter)
WHERE quarter < reviewed_on
