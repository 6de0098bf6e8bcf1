j AS (SELECT p.vendor_id, v.vendor_name, v.category, p.overall_score FROM c_perf p JOIN c_vendors v USING (vendor_id) WHERE v.category IS NOT NULL),
pv AS (SELECT vendor_id, vendor_name, category, avg(overall_score) AS vs FROM j GROUP BY ALL),
pc AS (SELECT category, avg(overall_score) AS ca FROM j GROUP BY category)
SELECT vendor_id, vendor_name, category, round(vs, 1) AS vendor_score, round(ca, 1) AS category_avg, round(vs - ca, 1) AS gap_vs_peers
FROM pv JOIN pc USING (category) WHERE round(vs - ca, 1) < 0
