pq AS (SELECT vendor_id, CAST(date_trunc('quarter', metric_date) AS DATE) AS quarter, avg(overall_score) AS avg_score,
              avg(on_time_pct) AS avg_on_time, avg(defect_rate_pct) AS avg_defect, avg(quality_score) AS avg_quality
       FROM c_perf GROUP BY ALL),
pq2 AS (SELECT *, avg_score - lag(avg_score) OVER (PARTITION BY vendor_id ORDER BY quarter) AS score_delta FROM pq),
rq AS (SELECT vendor_id, CAST(date_trunc('quarter', assessment_date) AS DATE) AS quarter, avg(overall_risk) AS risk FROM c_risk GROUP BY ALL),
base AS (
  SELECT o.vendor_id, o.quarter, o.outcome_id, p.avg_score, p.avg_on_time, p.avg_defect, p.avg_quality,
         coalesce(p.score_delta, 0.0) AS score_delta, o.escalation_flag, o.incident_count, o.sla_breach_flag, o.payment_dispute_flag,
         CAST(f.total_spend AS DOUBLE) AS total_spend, f.roi_score, f.overdue_invoices, f.invoice_accuracy, r.risk, o.churned
  FROM c_outcomes o LEFT JOIN pq2 p USING (vendor_id, quarter) LEFT JOIN c_fin f USING (vendor_id, quarter) LEFT JOIN rq r USING (vendor_id, quarter))
SELECT vendor_id, quarter, avg_score, avg_on_time, avg_defect, avg_quality, score_delta, escalation_flag, incident_count,
       sla_breach_flag, payment_dispute_flag, total_spend, roi_score, overdue_invoices, invoice_accuracy,
       last_value(risk IGNORE NULLS) OVER (PARTITION BY vendor_id ORDER BY quarter, outcome_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS overall_risk,
       churned, lead(churned) OVER (PARTITION BY vendor_id ORDER BY quarter, outcome_id) AS churn_next
FROM base
