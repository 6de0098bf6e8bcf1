profile AS (
  SELECT s.vendor_id, s.vendor_name, s.avg_performance, s.overall_risk, s.risk_level,
         CASE WHEN (SELECT count(*) FROM c_audits) > 0 THEN a.audit_score ELSE s.avg_performance END AS compliance_score,
         a.compliance_status, a.next_audit_date
  FROM scorecard s LEFT JOIN latest_audit a USING (vendor_id)),
q AS (
  SELECT p.*, round(0.45 * coalesce(p.overall_risk, 0) + 0.30 * (100 - coalesce(p.avg_performance, 0))
                    + 0.25 * (100 - coalesce(p.compliance_score, 0)), 1) AS priority_score,
         r.financial_risk, r.operational_risk, r.compliance_risk, r.mitigation_status, f.payment_days_avg, f.overdue_total
  FROM profile p LEFT JOIN latest_risk r USING (vendor_id)
  LEFT JOIN (SELECT vendor_id, avg(payment_days) AS payment_days_avg, sum(overdue_invoices) AS overdue_total FROM c_fin GROUP BY vendor_id) f USING (vendor_id)),
b AS (
  SELECT * REPLACE (CASE WHEN (SELECT count(overall_risk) FROM q) = 0
                         THEN round(0.40 * coalesce(financial_risk, 0) + 0.35 * coalesce(operational_risk, 0) + 0.25 * coalesce(compliance_risk, 0), 1)
                         ELSE overall_risk END AS overall_risk)
  FROM q),
rq AS (SELECT vendor_id, vendor_name, priority_score, overall_risk,
       coalesce(risk_level, CASE WHEN overall_risk >= 60 THEN 'High' WHEN overall_risk >= 35 THEN 'Medium' WHEN overall_risk < 35 THEN 'Low' END) AS risk_level,
       avg_performance, compliance_score, financial_risk, operational_risk, compliance_risk, mitigation_status, compliance_status,
       next_audit_date, payment_days_avg, overdue_total
FROM b)
SELECT count(*) AS vendors, count(*) FILTER (WHERE risk_level = 'High') AS high_vendors,
       count(*) FILTER (WHERE compliance_score < 70 OR compliance_score IS NULL) AS low_compliance, avg(priority_score) AS mean_priority
FROM rq
