qs AS (SELECT * FROM (VALUES (DATE '2024-07-01'), (DATE '2024-10-01')) t(quarter)),
cats AS (SELECT DISTINCT category FROM c_vendors),
grid AS (SELECT quarter, category, false AS is_all FROM qs, cats UNION ALL SELECT quarter, 'All', true FROM qs),
perf AS (SELECT CAST(date_trunc('quarter', p.metric_date) AS DATE) AS quarter, v.category, p.overall_score FROM c_perf p JOIN c_vendors v USING (vendor_id)),
fin AS (SELECT f.quarter, v.category, f.total_spend, f.cost_savings, f.roi_score FROM c_fin f JOIN c_vendors v USING (vendor_id)),
lv AS (SELECT q.quarter, v.category, r.risk_level FROM qs q
       JOIN (SELECT * FROM c_risk) r ON r.assessment_date <= last_day(q.quarter + INTERVAL 2 MONTH)
       JOIN c_vendors v USING (vendor_id)
       QUALIFY row_number() OVER (PARTITION BY q.quarter, r.vendor_id ORDER BY r.assessment_date DESC, r.risk_id DESC) = 1),
g AS (
  SELECT g.quarter, g.category,
    (SELECT avg(overall_score) FROM perf p WHERE p.quarter = g.quarter AND (g.is_all OR p.category IS NOT DISTINCT FROM g.category)) AS mean_score,
    (SELECT count(*) FILTER (WHERE risk_level = 'High') FROM lv l WHERE l.quarter = g.quarter AND (g.is_all OR l.category IS NOT DISTINCT FROM g.category)) AS high_vendors,
    (SELECT count(*) FILTER (WHERE risk_level = 'Medium') FROM lv l WHERE l.quarter = g.quarter AND (g.is_all OR l.category IS NOT DISTINCT FROM g.category)) AS medium_vendors,
    (SELECT count(*) FILTER (WHERE risk_level = 'Low') FROM lv l WHERE l.quarter = g.quarter AND (g.is_all OR l.category IS NOT DISTINCT FROM g.category)) AS low_vendors,
    (SELECT CAST(sum(total_spend) AS DOUBLE) FROM fin f WHERE f.quarter = g.quarter AND (g.is_all OR f.category IS NOT DISTINCT FROM g.category)) AS spend,
    (SELECT CAST(sum(cost_savings) AS DOUBLE) FROM fin f WHERE f.quarter = g.quarter AND (g.is_all OR f.category IS NOT DISTINCT FROM g.category)) AS savings,
    (SELECT avg(roi_score) FROM fin f WHERE f.quarter = g.quarter AND (g.is_all OR f.category IS NOT DISTINCT FROM g.category)) AS mean_roi
  FROM grid g)
SELECT quarter, category, mean_score, mean_score - lag(mean_score) OVER (PARTITION BY category ORDER BY quarter) AS score_change,
       high_vendors, medium_vendors, low_vendors, spend, savings, 100 * savings / nullif(spend, 0) AS savings_rate, mean_roi
FROM g
