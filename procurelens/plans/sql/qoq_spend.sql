SELECT vendor_id, quarter, CAST(total_spend AS DOUBLE) AS total_spend, CAST(prev AS DOUBLE) AS prev_spend,
       round(100 * (CAST(total_spend AS DOUBLE) - CAST(prev AS DOUBLE)) / nullif(CAST(prev AS DOUBLE), 0), 1) AS qoq_spend_change_pct
FROM (SELECT *, lag(total_spend) OVER (PARTITION BY vendor_id ORDER BY quarter, fin_id) AS prev FROM c_fin)
