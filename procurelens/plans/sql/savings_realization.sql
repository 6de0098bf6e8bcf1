SELECT v.category, count(DISTINCT f.vendor_id) AS vendors,
       CAST(round(sum(f.cost_savings), 0) AS DOUBLE) AS total_savings, CAST(round(sum(f.total_spend), 0) AS DOUBLE) AS total_spend,
       round(100 * CAST(sum(f.cost_savings) AS DOUBLE) / nullif(CAST(sum(f.total_spend) AS DOUBLE), 0), 2) AS savings_rate_pct,
       count(*) FILTER (WHERE f.cost_savings > 0) AS quarters_with_savings
FROM c_fin f JOIN c_vendors v USING (vendor_id) GROUP BY v.category
