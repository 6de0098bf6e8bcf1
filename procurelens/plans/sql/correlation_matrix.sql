SELECT 'on_time_pct' AS x, 'on_time_pct' AS y,
       CASE WHEN regr_count(on_time_pct, on_time_pct) >= 2 AND regr_sxx(on_time_pct, on_time_pct) > 0 AND regr_syy(on_time_pct, on_time_pct) > 0
            THEN round(greatest(-1.0, least(1.0, regr_sxy(on_time_pct, on_time_pct) / sqrt(regr_sxx(on_time_pct, on_time_pct) * regr_syy(on_time_pct, on_time_pct)))), 3) END AS r,
       regr_count(on_time_pct, on_time_pct) AS pairs FROM c_perf
UNION ALL
SELECT 'on_time_pct' AS x, 'defect_rate_pct' AS y,
       CASE WHEN regr_count(defect_rate_pct, on_time_pct) >= 2 AND regr_sxx(defect_rate_pct, on_time_pct) > 0 AND regr_syy(defect_rate_pct, on_time_pct) > 0
            THEN round(greatest(-1.0, least(1.0, regr_sxy(defect_rate_pct, on_time_pct) / sqrt(regr_sxx(defect_rate_pct, on_time_pct) * regr_syy(defect_rate_pct, on_time_pct)))), 3) END AS r,
       regr_count(defect_rate_pct, on_time_pct) AS pairs FROM c_perf
UNION ALL
SELECT 'on_time_pct' AS x, 'cost_variance' AS y,
       CASE WHEN regr_count(cost_variance, on_time_pct) >= 2 AND regr_sxx(cost_variance, on_time_pct) > 0 AND regr_syy(cost_variance, on_time_pct) > 0
            THEN round(greatest(-1.0, least(1.0, regr_sxy(cost_variance, on_time_pct) / sqrt(regr_sxx(cost_variance, on_time_pct) * regr_syy(cost_variance, on_time_pct)))), 3) END AS r,
       regr_count(cost_variance, on_time_pct) AS pairs FROM c_perf
UNION ALL
SELECT 'on_time_pct' AS x, 'quality_score' AS y,
       CASE WHEN regr_count(quality_score, on_time_pct) >= 2 AND regr_sxx(quality_score, on_time_pct) > 0 AND regr_syy(quality_score, on_time_pct) > 0
            THEN round(greatest(-1.0, least(1.0, regr_sxy(quality_score, on_time_pct) / sqrt(regr_sxx(quality_score, on_time_pct) * regr_syy(quality_score, on_time_pct)))), 3) END AS r,
       regr_count(quality_score, on_time_pct) AS pairs FROM c_perf
UNION ALL
SELECT 'on_time_pct' AS x, 'overall_score' AS y,
       CASE WHEN regr_count(overall_score, on_time_pct) >= 2 AND regr_sxx(overall_score, on_time_pct) > 0 AND regr_syy(overall_score, on_time_pct) > 0
            THEN round(greatest(-1.0, least(1.0, regr_sxy(overall_score, on_time_pct) / sqrt(regr_sxx(overall_score, on_time_pct) * regr_syy(overall_score, on_time_pct)))), 3) END AS r,
       regr_count(overall_score, on_time_pct) AS pairs FROM c_perf
UNION ALL
SELECT 'defect_rate_pct' AS x, 'on_time_pct' AS y,
       CASE WHEN regr_count(on_time_pct, defect_rate_pct) >= 2 AND regr_sxx(on_time_pct, defect_rate_pct) > 0 AND regr_syy(on_time_pct, defect_rate_pct) > 0
            THEN round(greatest(-1.0, least(1.0, regr_sxy(on_time_pct, defect_rate_pct) / sqrt(regr_sxx(on_time_pct, defect_rate_pct) * regr_syy(on_time_pct, defect_rate_pct)))), 3) END AS r,
       regr_count(on_time_pct, defect_rate_pct) AS pairs FROM c_perf
UNION ALL
SELECT 'defect_rate_pct' AS x, 'defect_rate_pct' AS y,
       CASE WHEN regr_count(defect_rate_pct, defect_rate_pct) >= 2 AND regr_sxx(defect_rate_pct, defect_rate_pct) > 0 AND regr_syy(defect_rate_pct, defect_rate_pct) > 0
            THEN round(greatest(-1.0, least(1.0, regr_sxy(defect_rate_pct, defect_rate_pct) / sqrt(regr_sxx(defect_rate_pct, defect_rate_pct) * regr_syy(defect_rate_pct, defect_rate_pct)))), 3) END AS r,
       regr_count(defect_rate_pct, defect_rate_pct) AS pairs FROM c_perf
UNION ALL
SELECT 'defect_rate_pct' AS x, 'cost_variance' AS y,
       CASE WHEN regr_count(cost_variance, defect_rate_pct) >= 2 AND regr_sxx(cost_variance, defect_rate_pct) > 0 AND regr_syy(cost_variance, defect_rate_pct) > 0
            THEN round(greatest(-1.0, least(1.0, regr_sxy(cost_variance, defect_rate_pct) / sqrt(regr_sxx(cost_variance, defect_rate_pct) * regr_syy(cost_variance, defect_rate_pct)))), 3) END AS r,
       regr_count(cost_variance, defect_rate_pct) AS pairs FROM c_perf
UNION ALL
SELECT 'defect_rate_pct' AS x, 'quality_score' AS y,
       CASE WHEN regr_count(quality_score, defect_rate_pct) >= 2 AND regr_sxx(quality_score, defect_rate_pct) > 0 AND regr_syy(quality_score, defect_rate_pct) > 0
            THEN round(greatest(-1.0, least(1.0, regr_sxy(quality_score, defect_rate_pct) / sqrt(regr_sxx(quality_score, defect_rate_pct) * regr_syy(quality_score, defect_rate_pct)))), 3) END AS r,
       regr_count(quality_score, defect_rate_pct) AS pairs FROM c_perf
UNION ALL
SELECT 'defect_rate_pct' AS x, 'overall_score' AS y,
       CASE WHEN regr_count(overall_score, defect_rate_pct) >= 2 AND regr_sxx(overall_score, defect_rate_pct) > 0 AND regr_syy(overall_score, defect_rate_pct) > 0
            THEN round(greatest(-1.0, least(1.0, regr_sxy(overall_score, defect_rate_pct) / sqrt(regr_sxx(overall_score, defect_rate_pct) * regr_syy(overall_score, defect_rate_pct)))), 3) END AS r,
       regr_count(overall_score, defect_rate_pct) AS pairs FROM c_perf
UNION ALL
SELECT 'cost_variance' AS x, 'on_time_pct' AS y,
       CASE WHEN regr_count(on_time_pct, cost_variance) >= 2 AND regr_sxx(on_time_pct, cost_variance) > 0 AND regr_syy(on_time_pct, cost_variance) > 0
            THEN round(greatest(-1.0, least(1.0, regr_sxy(on_time_pct, cost_variance) / sqrt(regr_sxx(on_time_pct, cost_variance) * regr_syy(on_time_pct, cost_variance)))), 3) END AS r,
       regr_count(on_time_pct, cost_variance) AS pairs FROM c_perf
UNION ALL
SELECT 'cost_variance' AS x, 'defect_rate_pct' AS y,
       CASE WHEN regr_count(defect_rate_pct, cost_variance) >= 2 AND regr_sxx(defect_rate_pct, cost_variance) > 0 AND regr_syy(defect_rate_pct, cost_variance) > 0
            THEN round(greatest(-1.0, least(1.0, regr_sxy(defect_rate_pct, cost_variance) / sqrt(regr_sxx(defect_rate_pct, cost_variance) * regr_syy(defect_rate_pct, cost_variance)))), 3) END AS r,
       regr_count(defect_rate_pct, cost_variance) AS pairs FROM c_perf
UNION ALL
SELECT 'cost_variance' AS x, 'cost_variance' AS y,
       CASE WHEN regr_count(cost_variance, cost_variance) >= 2 AND regr_sxx(cost_variance, cost_variance) > 0 AND regr_syy(cost_variance, cost_variance) > 0
            THEN round(greatest(-1.0, least(1.0, regr_sxy(cost_variance, cost_variance) / sqrt(regr_sxx(cost_variance, cost_variance) * regr_syy(cost_variance, cost_variance)))), 3) END AS r,
       regr_count(cost_variance, cost_variance) AS pairs FROM c_perf
UNION ALL
SELECT 'cost_variance' AS x, 'quality_score' AS y,
       CASE WHEN regr_count(quality_score, cost_variance) >= 2 AND regr_sxx(quality_score, cost_variance) > 0 AND regr_syy(quality_score, cost_variance) > 0
            THEN round(greatest(-1.0, least(1.0, regr_sxy(quality_score, cost_variance) / sqrt(regr_sxx(quality_score, cost_variance) * regr_syy(quality_score, cost_variance)))), 3) END AS r,
       regr_count(quality_score, cost_variance) AS pairs FROM c_perf
UNION ALL
SELECT 'cost_variance' AS x, 'overall_score' AS y,
       CASE WHEN regr_count(overall_score, cost_variance) >= 2 AND regr_sxx(overall_score, cost_variance) > 0 AND regr_syy(overall_score, cost_variance) > 0
            THEN round(greatest(-1.0, least(1.0, regr_sxy(overall_score, cost_variance) / sqrt(regr_sxx(overall_score, cost_variance) * regr_syy(overall_score, cost_variance)))), 3) END AS r,
       regr_count(overall_score, cost_variance) AS pairs FROM c_perf
UNION ALL
SELECT 'quality_score' AS x, 'on_time_pct' AS y,
       CASE WHEN regr_count(on_time_pct, quality_score) >= 2 AND regr_sxx(on_time_pct, quality_score) > 0 AND regr_syy(on_time_pct, quality_score) > 0
            THEN round(greatest(-1.0, least(1.0, regr_sxy(on_time_pct, quality_score) / sqrt(regr_sxx(on_time_pct, quality_score) * regr_syy(on_time_pct, quality_score)))), 3) END AS r,
       regr_count(on_time_pct, quality_score) AS pairs FROM c_perf
UNION ALL
SELECT 'quality_score' AS x, 'defect_rate_pct' AS y,
       CASE WHEN regr_count(defect_rate_pct, quality_score) >= 2 AND regr_sxx(defect_rate_pct, quality_score) > 0 AND regr_syy(defect_rate_pct, quality_score) > 0
            THEN round(greatest(-1.0, least(1.0, regr_sxy(defect_rate_pct, quality_score) / sqrt(regr_sxx(defect_rate_pct, quality_score) * regr_syy(defect_rate_pct, quality_score)))), 3) END AS r,
       regr_count(defect_rate_pct, quality_score) AS pairs FROM c_perf
UNION ALL
SELECT 'quality_score' AS x, 'cost_variance' AS y,
       CASE WHEN regr_count(cost_variance, quality_score) >= 2 AND regr_sxx(cost_variance, quality_score) > 0 AND regr_syy(cost_variance, quality_score) > 0
            THEN round(greatest(-1.0, least(1.0, regr_sxy(cost_variance, quality_score) / sqrt(regr_sxx(cost_variance, quality_score) * regr_syy(cost_variance, quality_score)))), 3) END AS r,
       regr_count(cost_variance, quality_score) AS pairs FROM c_perf
UNION ALL
SELECT 'quality_score' AS x, 'quality_score' AS y,
       CASE WHEN regr_count(quality_score, quality_score) >= 2 AND regr_sxx(quality_score, quality_score) > 0 AND regr_syy(quality_score, quality_score) > 0
            THEN round(greatest(-1.0, least(1.0, regr_sxy(quality_score, quality_score) / sqrt(regr_sxx(quality_score, quality_score) * regr_syy(quality_score, quality_score)))), 3) END AS r,
       regr_count(quality_score, quality_score) AS pairs FROM c_perf
UNION ALL
SELECT 'quality_score' AS x, 'overall_score' AS y,
       CASE WHEN regr_count(overall_score, quality_score) >= 2 AND regr_sxx(overall_score, quality_score) > 0 AND regr_syy(overall_score, quality_score) > 0
            THEN round(greatest(-1.0, least(1.0, regr_sxy(overall_score, quality_score) / sqrt(regr_sxx(overall_score, quality_score) * regr_syy(overall_score, quality_score)))), 3) END AS r,
       regr_count(overall_score, quality_score) AS pairs FROM c_perf
UNION ALL
SELECT 'overall_score' AS x, 'on_time_pct' AS y,
       CASE WHEN regr_count(on_time_pct, overall_score) >= 2 AND regr_sxx(on_time_pct, overall_score) > 0 AND regr_syy(on_time_pct, overall_score) > 0
            THEN round(greatest(-1.0, least(1.0, regr_sxy(on_time_pct, overall_score) / sqrt(regr_sxx(on_time_pct, overall_score) * regr_syy(on_time_pct, overall_score)))), 3) END AS r,
       regr_count(on_time_pct, overall_score) AS pairs FROM c_perf
UNION ALL
SELECT 'overall_score' AS x, 'defect_rate_pct' AS y,
       CASE WHEN regr_count(defect_rate_pct, overall_score) >= 2 AND regr_sxx(defect_rate_pct, overall_score) > 0 AND regr_syy(defect_rate_pct, overall_score) > 0
            THEN round(greatest(-1.0, least(1.0, regr_sxy(defect_rate_pct, overall_score) / sqrt(regr_sxx(defect_rate_pct, overall_score) * regr_syy(defect_rate_pct, overall_score)))), 3) END AS r,
       regr_count(defect_rate_pct, overall_score) AS pairs FROM c_perf
UNION ALL
SELECT 'overall_score' AS x, 'cost_variance' AS y,
       CASE WHEN regr_count(cost_variance, overall_score) >= 2 AND regr_sxx(cost_variance, overall_score) > 0 AND regr_syy(cost_variance, overall_score) > 0
            THEN round(greatest(-1.0, least(1.0, regr_sxy(cost_variance, overall_score) / sqrt(regr_sxx(cost_variance, overall_score) * regr_syy(cost_variance, overall_score)))), 3) END AS r,
       regr_count(cost_variance, overall_score) AS pairs FROM c_perf
UNION ALL
SELECT 'overall_score' AS x, 'quality_score' AS y,
       CASE WHEN regr_count(quality_score, overall_score) >= 2 AND regr_sxx(quality_score, overall_score) > 0 AND regr_syy(quality_score, overall_score) > 0
            THEN round(greatest(-1.0, least(1.0, regr_sxy(quality_score, overall_score) / sqrt(regr_sxx(quality_score, overall_score) * regr_syy(quality_score, overall_score)))), 3) END AS r,
       regr_count(quality_score, overall_score) AS pairs FROM c_perf
UNION ALL
SELECT 'overall_score' AS x, 'overall_score' AS y,
       CASE WHEN regr_count(overall_score, overall_score) >= 2 AND regr_sxx(overall_score, overall_score) > 0 AND regr_syy(overall_score, overall_score) > 0
            THEN round(greatest(-1.0, least(1.0, regr_sxy(overall_score, overall_score) / sqrt(regr_sxx(overall_score, overall_score) * regr_syy(overall_score, overall_score)))), 3) END AS r,
       regr_count(overall_score, overall_score) AS pairs FROM c_perf
