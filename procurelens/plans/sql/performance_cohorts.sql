fq AS (SELECT min(date_trunc('quarter', metric_date)) AS f FROM c_perf),
init AS (SELECT vendor_id, avg(overall_score) AS initial_score FROM c_perf WHERE date_trunc('quarter', metric_date) = (SELECT f FROM fq)
         GROUP BY vendor_id HAVING avg(overall_score) IS NOT NULL),
e AS (SELECT quantile_cont(initial_score, 0.25) AS e1, quantile_cont(initial_score, 0.5) AS e2, quantile_cont(initial_score, 0.75) AS e3 FROM init),
cohorts AS (SELECT vendor_id, initial_score,
                   CASE WHEN initial_score <= e1 THEN 'Q1 (weakest start)' WHEN initial_score <= e2 THEN 'Q2' WHEN initial_score <= e3 THEN 'Q3' ELSE 'Q4 (strongest start)' END AS cohort
            FROM init, e)
SELECT * FROM cohorts
