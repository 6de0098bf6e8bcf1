spend AS (SELECT vendor_id, CAST(sum(total_spend) AS DOUBLE) AS total_spend FROM c_fin GROUP BY vendor_id),
raw_f AS (SELECT s.vendor_id, s.category, s.avg_performance, s.avg_on_time, s.avg_defect_rate, sp.total_spend
          FROM scorecard s LEFT JOIN spend sp USING (vendor_id)),
med AS (SELECT quantile_cont(avg_performance, 0.5) AS mp, quantile_cont(avg_on_time, 0.5) AS mo,
               quantile_cont(avg_defect_rate, 0.5) AS md, quantile_cont(total_spend, 0.5) AS ms FROM raw_f),
feat AS (SELECT vendor_id, regexp_replace(category, '^\s+|\s+$', '', 'g') AS segment,
                coalesce(avg_performance, mp) AS avg_performance, coalesce(avg_on_time, mo) AS avg_on_time,
                coalesce(avg_defect_rate, md) AS avg_defect_rate, coalesce(total_spend, ms) AS total_spend
         FROM raw_f, med),
seg AS (SELECT segment, count(*) AS vendors, avg(avg_performance) AS p, avg(avg_on_time) AS o, avg(avg_defect_rate) AS d,
               avg(total_spend) AS s FROM feat GROUP BY segment),
pm AS (SELECT quantile_cont(p, 0.5) AS med_p, quantile_cont(s, 0.5) AS med_s FROM seg),
prof AS (SELECT segment, vendors, round(p, 2) AS mean_performance, round(o, 2) AS mean_on_time, round(d, 2) AS mean_defect_rate,
                round(s, 2) AS mean_spend,
                CASE WHEN p >= med_p AND s >= med_s THEN 'strategic' WHEN p >= med_p THEN 'efficient' WHEN s >= med_s THEN 'watch_list' ELSE 'tail' END AS persona,
                s AS raw_spend
         FROM seg, pm)

SELECT segment, vendors, mean_performance, mean_on_time, mean_defect_rate, mean_spend, persona FROM prof
