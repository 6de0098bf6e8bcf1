queue AS (
  SELECT r.vendor_id, v.category, r.assessment_date, r.overall_risk, r.financial_risk, r.operational_risk,
         r.compliance_risk, r.risk_level, r.mitigation_status, r.incident_flag,
         round(0.55 * coalesce(r.overall_risk, 0) + 0.20 * coalesce(r.financial_risk, 0)
               + 0.15 * coalesce(r.operational_risk, 0) + 0.10 * coalesce(r.compliance_risk, 0), 1) AS review_priority,
         r.overall_risk - p.overall_risk AS risk_delta
  FROM latest_risk r
  LEFT JOIN c_vendors v USING (vendor_id)
  LEFT JOIN (SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY vendor_id ORDER BY assessment_date DESC, risk_id DESC) AS rn FROM c_risk)
    WHERE rn = 2) p USING (vendor_id)
)

SELECT category, count(*) AS vendors, avg(overall_risk) AS mean_risk FROM queue GROUP BY category
