v AS (SELECT vendor_id, sum(total_spend) AS spend FROM c_fin GROUP BY vendor_id),
t AS (SELECT CAST(sum(spend) AS DOUBLE) AS t FROM v)
SELECT vendor_id, CAST(spend AS DOUBLE) AS spend,
       round(100 * CAST(spend AS DOUBLE) / nullif((SELECT t FROM t), 0), 2) AS pct_of_total,
       round(100 * CAST(sum(spend) OVER (ORDER BY spend DESC NULLS LAST, vendor_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
             / nullif((SELECT t FROM t), 0), 1) AS cumulative_pct
FROM v
