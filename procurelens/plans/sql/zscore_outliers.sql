r AS (SELECT * FROM c_perf WHERE overall_score IS NOT NULL),
st AS (SELECT avg(overall_score) AS mu, stddev_pop(overall_score) AS sd FROM r)
SELECT metric_id, vendor_id, metric_date, overall_score, (overall_score - mu) / (sd + 1e-9) AS z
FROM r, st WHERE abs((overall_score - mu) / (sd + 1e-9)) > 2
