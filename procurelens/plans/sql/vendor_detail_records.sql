ph AS (SELECT vendor_id, list(struct_pack(metric_date := metric_date, on_time_pct := on_time_pct, defect_rate_pct := defect_rate_pct,
                                           quality_score := quality_score, overall_score := overall_score) ORDER BY metric_date, metric_id) AS performance_history
       FROM c_perf GROUP BY vendor_id),
fr AS (SELECT vendor_id, list(struct_pack(quarter := quarter, total_spend := total_spend, cost_savings := cost_savings,
                                           invoice_count := invoice_count, payment_days := payment_days) ORDER BY quarter, fin_id) AS financial_rows
       FROM c_fin GROUP BY vendor_id)
SELECT v.vendor_id, v.vendor_name, coalesce(ph.performance_history, []) AS performance_history,
       coalesce(fr.financial_rows, []) AS financial_rows,
       CASE WHEN r.vendor_id IS NOT NULL THEN struct_pack(assessment_date := r.assessment_date, overall_risk := r.overall_risk,
                                                         risk_level := r.risk_level, mitigation_status := r.mitigation_status) END AS latest_risk
FROM c_vendors v LEFT JOIN ph USING (vendor_id) LEFT JOIN fr USING (vendor_id) LEFT JOIN latest_risk r USING (vendor_id)
