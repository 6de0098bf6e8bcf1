tiers AS (
  SELECT vendor_id, avg_performance,
         CASE WHEN n = 1 THEN 2 ELSE greatest(1, CAST(ceil(3.0 * (r - 1) / (n - 1)) AS BIGINT)) END AS tier_rank
  FROM (SELECT vendor_id, avg_performance,
               row_number() OVER (ORDER BY avg_performance, vendor_id) AS r,
               count(*) OVER () AS n
        FROM scorecard WHERE avg_performance IS NOT NULL)
)

SELECT vendor_id, avg_performance, tier_rank,
       CASE tier_rank WHEN 1 THEN 'Watchlist' WHEN 2 THEN 'Stable' ELSE 'Top Tier' END AS tier
FROM tiers
