v AS (SELECT vendor_id, sum(total_spend) AS spend FROM c_fin GROUP BY vendor_id),
r AS (SELECT vendor_id, spend, row_number() OVER (ORDER BY spend ASC NULLS FIRST, vendor_id) AS r, count(*) OVER () AS n FROM v),
b AS (SELECT *, n // 4 AS q, n % 4 AS rem FROM r),
t AS (SELECT vendor_id, spend,
             CAST(CASE WHEN r <= rem * (q + 1) THEN ceil(r / (q + 1.0)) ELSE rem + ceil((r - rem * (q + 1)) / CAST(q AS DOUBLE)) END AS INTEGER) AS spend_quartile
      FROM b)
SELECT vendor_id, CAST(spend AS DOUBLE) AS spend, spend_quartile,
       CASE spend_quartile WHEN 1 THEN 'Tail' WHEN 2 THEN 'Transactional' WHEN 3 THEN 'Core' ELSE 'Strategic' END AS spend_tier
FROM t
