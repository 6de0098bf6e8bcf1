cats AS (
  SELECT category, CAST(sum(total_spend) AS DOUBLE) AS spend, CAST(sum(cost_savings) AS DOUBLE) AS savings,
         count(DISTINCT vendor_id) AS vendors
  FROM c_fin WHERE category IS NOT NULL GROUP BY category
  UNION ALL
  SELECT 'All', CAST(sum(total_spend) AS DOUBLE), CAST(sum(cost_savings) AS DOUBLE), count(DISTINCT vendor_id) FROM c_fin
)
SELECT category, spend, savings, vendors,
       CASE WHEN spend IS NULL OR spend = 0 THEN 0.0 ELSE round(100 * savings / spend, 1) END AS savings_rate,
       100 * savings / nullif((SELECT CAST(sum(cost_savings) AS DOUBLE) FROM c_fin), 0) AS savings_share
FROM cats
