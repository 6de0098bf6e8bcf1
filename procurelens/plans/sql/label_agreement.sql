w AS (SELECT vendor_id, 0.5 * (100 - avg_performance) + 5 * avg_defect_rate + 0.3 * (100 - avg_on_time) AS predicted_risk,
             risk_level AS assessed_level FROM scorecard),
w2 AS (SELECT vendor_id, predicted_risk,
              CASE WHEN predicted_risk IS NULL THEN NULL WHEN predicted_risk > 60 THEN 'High' WHEN predicted_risk > 35 THEN 'Medium' ELSE 'Low' END AS predicted_level,
              assessed_level FROM w)

SELECT count(*) AS vendors, count(*) FILTER (WHERE predicted_level = assessed_level) AS agreeing,
       100.0 * count(*) FILTER (WHERE predicted_level = assessed_level) / nullif(count(*), 0) AS agreement_pct
FROM w2
