once AS (SELECT DISTINCT ON (prediction_id) *, CAST(date_trunc('quarter', prediction_date) AS DATE) AS quarter FROM ml_predictions),
latest AS (
  SELECT * FROM once QUALIFY row_number() OVER (PARTITION BY vendor_id, model_version, quarter ORDER BY prediction_date DESC, prediction_id DESC) = 1),
known AS (
  SELECT l.model_version, l.quarter, l.churn_prob AS p,
         CASE WHEN l.churn_prob IS NOT NULL THEN (SELECT churned FROM c_outcomes o WHERE o.vendor_id = l.vendor_id AND o.quarter > l.quarter ORDER BY o.quarter, o.outcome_id LIMIT 1) END AS y
  FROM latest l),
pairs AS (
  SELECT a.model_version, a.quarter, avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS roc_auc
  FROM known a JOIN known b ON a.model_version IS NOT DISTINCT FROM b.model_version AND a.quarter IS NOT DISTINCT FROM b.quarter AND a.y = 1 AND b.y = 0
  GROUP BY ALL)
SELECT k.model_version, k.quarter, count(*) AS predictions, count(y) AS reviewed, coalesce(sum(y), 0) AS churned, avg(y) AS churn_rate,
       avg(p) FILTER (y IS NOT NULL) AS mean_predicted, avg((p - y) * (p - y)) AS brier, any_value(roc_auc) AS roc_auc
FROM known k LEFT JOIN pairs q ON k.model_version IS NOT DISTINCT FROM q.model_version AND k.quarter IS NOT DISTINCT FROM q.quarter
GROUP BY k.model_version, k.quarter
