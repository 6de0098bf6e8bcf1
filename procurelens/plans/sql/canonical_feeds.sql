-- Canonical rows of the six vendor feeds, for DuckDB over the raw tables.
-- Exact repeats count once; labels are trimmed, matched ignoring case and spelled
-- as listed; quarters become their first day; invalid fact rows are quarantined;
-- stored performance rows of vendors with file rows and older restatements of a
-- financial vendor-quarter are superseded.
c_vendors AS (
  SELECT vendor_id,
         regexp_replace(vendor_name, '^\s+|\s+$', '', 'g') AS vendor_name,
         CASE lower(regexp_replace(category, '^\s+|\s+$', '', 'g'))
           WHEN 'software' THEN 'Software' WHEN 'freight' THEN 'Freight' WHEN 'components' THEN 'Components'
           WHEN 'advisory' THEN 'Advisory' WHEN 'packaging' THEN 'Packaging' WHEN 'facilities' THEN 'Facilities'
           WHEN 'chemicals' THEN 'Chemicals' END AS category,
         email, phone, contract_value, start_date, end_date,
         CASE lower(regexp_replace(status, '^\s+|\s+$', '', 'g'))
           WHEN 'active' THEN 'Active' WHEN 'under review' THEN 'Under Review' WHEN 'inactive' THEN 'Inactive' END AS status,
         CASE lower(regexp_replace(risk_level, '^\s+|\s+$', '', 'g'))
           WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium' WHEN 'high' THEN 'High' END AS risk_level,
         country, rating, last_modified
  FROM vendor_master
),
p_norm AS (
  SELECT metric_id, vendor_id, regexp_replace(vendor_name, '^\s+|\s+$', '', 'g') AS vendor_name, metric_date,
         on_time_pct, defect_rate_pct, cost_variance, quality_score, overall_score,
         CASE lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) WHEN 'stored' THEN 'stored' WHEN 'file' THEN 'file' END AS source,
         recorded_at
  FROM (SELECT DISTINCT * FROM performance_metrics)
),
p_valid AS (
  SELECT * FROM p_norm
  WHERE vendor_id IN (SELECT vendor_id FROM c_vendors)
    AND metric_date IS NOT NULL
    AND (on_time_pct IS NULL OR on_time_pct BETWEEN 0 AND 100)
    AND (quality_score IS NULL OR quality_score BETWEEN 0 AND 100)
    AND (defect_rate_pct IS NULL OR defect_rate_pct BETWEEN 0 AND 100)
),
c_perf AS (
  SELECT * FROM p_valid
  WHERE NOT (coalesce(source = 'stored', false)
             AND vendor_id IN (SELECT vendor_id FROM p_valid WHERE source = 'file'))
),
f_norm AS (
  SELECT fin_id, vendor_id, period,
         CASE lower(regexp_replace(category, '^\s+|\s+$', '', 'g'))
           WHEN 'software' THEN 'Software' WHEN 'freight' THEN 'Freight' WHEN 'components' THEN 'Components'
           WHEN 'advisory' THEN 'Advisory' WHEN 'packaging' THEN 'Packaging' WHEN 'facilities' THEN 'Facilities'
           WHEN 'chemicals' THEN 'Chemicals' END AS category,
         total_spend, cost_savings, invoice_count, payment_days, contract_value, actual_cost, invoice_accuracy,
         budget_utilization, roi_score, overdue_invoices, discount_availed, last_modified,
         CASE
           WHEN regexp_matches(regexp_replace(period, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[Qq][1-4]$')
             THEN make_date(CAST(substr(regexp_replace(period, '^\s+|\s+$', '', 'g'), 1, 4) AS INTEGER),
                            (CAST(substr(regexp_replace(period, '^\s+|\s+$', '', 'g'), 7, 1) AS INTEGER) - 1) * 3 + 1, 1)
           WHEN regexp_matches(regexp_replace(period, '^\s+|\s+$', '', 'g'), '^[Qq][1-4]-[0-9]{4}$')
             THEN make_date(CAST(substr(regexp_replace(period, '^\s+|\s+$', '', 'g'), 4, 4) AS INTEGER),
                            (CAST(substr(regexp_replace(period, '^\s+|\s+$', '', 'g'), 2, 1) AS INTEGER) - 1) * 3 + 1, 1)
         END AS quarter
  FROM (SELECT DISTINCT * FROM financials)
),
f_valid AS (
  SELECT * FROM f_norm
  WHERE vendor_id IN (SELECT vendor_id FROM c_vendors) AND quarter IS NOT NULL AND year(quarter) >= 1
),
c_fin AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY vendor_id, quarter ORDER BY last_modified DESC, fin_id DESC) AS rn
    FROM f_valid)
  WHERE rn = 1
),
c_risk AS (
  SELECT risk_id, vendor_id, assessment_date, financial_risk, operational_risk, compliance_risk,
         geopolitical_risk, cyber_risk, overall_risk,
         CASE lower(regexp_replace(risk_level, '^\s+|\s+$', '', 'g'))
           WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium' WHEN 'high' THEN 'High' END AS risk_level,
         CASE lower(regexp_replace(mitigation_status, '^\s+|\s+$', '', 'g'))
           WHEN 'not started' THEN 'Not Started' WHEN 'in progress' THEN 'In Progress'
           WHEN 'completed' THEN 'Completed' WHEN 'monitoring' THEN 'Monitoring' END AS mitigation_status,
         incident_flag, notes
  FROM (SELECT DISTINCT * FROM risk_assessments)
  WHERE vendor_id IN (SELECT vendor_id FROM c_vendors)
    AND assessment_date IS NOT NULL
    AND (financial_risk IS NULL OR financial_risk BETWEEN 0 AND 100)
    AND (operational_risk IS NULL OR operational_risk BETWEEN 0 AND 100)
    AND (compliance_risk IS NULL OR compliance_risk BETWEEN 0 AND 100)
    AND (geopolitical_risk IS NULL OR geopolitical_risk BETWEEN 0 AND 100)
    AND (cyber_risk IS NULL OR cyber_risk BETWEEN 0 AND 100)
),
c_audits AS (
  SELECT compliance_id, vendor_id, audit_date, audit_score,
         CASE lower(regexp_replace(compliance_status, '^\s+|\s+$', '', 'g'))
           WHEN 'compliant' THEN 'Compliant' WHEN 'under review' THEN 'Under Review'
           WHEN 'non-compliant' THEN 'Non-Compliant' END AS compliance_status,
         certifications, major_findings, minor_findings, regulatory_breach_flag,
         CASE lower(regexp_replace(corrective_action_status, '^\s+|\s+$', '', 'g'))
           WHEN 'open' THEN 'Open' WHEN 'in progress' THEN 'In Progress' WHEN 'closed' THEN 'Closed'
           WHEN 'not required' THEN 'Not Required' END AS corrective_action_status,
         next_audit_date, auditor, findings
  FROM (SELECT DISTINCT * FROM audits)
  WHERE vendor_id IN (SELECT vendor_id FROM c_vendors)
    AND audit_date IS NOT NULL
    AND (audit_score IS NULL OR audit_score BETWEEN 0 AND 100)
),
c_outcomes AS (
  SELECT * FROM (
    SELECT outcome_id, vendor_id, period, contract_renewed, renewal_term_months, churned, escalation_flag,
           incident_count, sla_breach_flag, payment_dispute_flag,
           CASE lower(regexp_replace(relationship_health, '^\s+|\s+$', '', 'g'))
             WHEN 'strong' THEN 'Strong' WHEN 'stable' THEN 'Stable' WHEN 'strained' THEN 'Strained'
             WHEN 'at risk' THEN 'At Risk' END AS relationship_health,
           CASE
             WHEN regexp_matches(regexp_replace(period, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[Qq][1-4]$')
               THEN make_date(CAST(substr(regexp_replace(period, '^\s+|\s+$', '', 'g'), 1, 4) AS INTEGER),
                              (CAST(substr(regexp_replace(period, '^\s+|\s+$', '', 'g'), 7, 1) AS INTEGER) - 1) * 3 + 1, 1)
             WHEN regexp_matches(regexp_replace(period, '^\s+|\s+$', '', 'g'), '^[Qq][1-4]-[0-9]{4}$')
               THEN make_date(CAST(substr(regexp_replace(period, '^\s+|\s+$', '', 'g'), 4, 4) AS INTEGER),
                              (CAST(substr(regexp_replace(period, '^\s+|\s+$', '', 'g'), 2, 1) AS INTEGER) - 1) * 3 + 1, 1)
           END AS quarter
    FROM (SELECT DISTINCT * FROM vendor_outcomes))
  WHERE vendor_id IN (SELECT vendor_id FROM c_vendors) AND quarter IS NOT NULL
),
latest_risk AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY vendor_id ORDER BY assessment_date DESC, risk_id DESC) AS rn FROM c_risk)
  WHERE rn = 1
),
latest_audit AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY vendor_id ORDER BY audit_date DESC, compliance_id DESC) AS rn FROM c_audits)
  WHERE rn = 1
),
scorecard AS (
  SELECT v.vendor_id, v.vendor_name, v.category, v.status, v.contract_value,
         p.avg_performance, p.avg_on_time, p.avg_defect_rate, p.avg_quality,
         CASE WHEN (SELECT count(*) FROM c_risk) > 0 THEN r.overall_risk END AS overall_risk,
         CASE WHEN (SELECT count(*) FROM c_risk) > 0 THEN r.risk_level ELSE v.risk_level END AS risk_level
  FROM c_vendors v
  LEFT JOIN (SELECT vendor_id, avg(overall_score) AS avg_performance, avg(on_time_pct) AS avg_on_time,
                    avg(defect_rate_pct) AS avg_defect_rate, avg(quality_score) AS avg_quality
             FROM c_perf GROUP BY vendor_id) p USING (vendor_id)
  LEFT JOIN latest_risk r USING (vendor_id)
)
