profile AS (
  SELECT s.vendor_id, s.vendor_name, s.category, s.avg_performance, s.avg_on_time, s.avg_quality, s.avg_defect_rate,
         s.overall_risk, s.risk_level,
         CASE WHEN (SELECT count(*) FROM c_audits) > 0 THEN a.audit_score ELSE s.avg_performance END AS compliance_score
  FROM scorecard s LEFT JOIN latest_audit a USING (vendor_id)
),
profile2 AS (
  SELECT *, (coalesce(compliance_score, 0) + coalesce(avg_on_time, 0) + coalesce(avg_quality, 0) + coalesce(avg_performance, 0))
            / nullif((compliance_score IS NOT NULL)::INT + (avg_on_time IS NOT NULL)::INT + (avg_quality IS NOT NULL)::INT
                     + (avg_performance IS NOT NULL)::INT, 0) AS composite_score
  FROM profile
)

SELECT vendor_id, vendor_name, compliance_score FROM profile2 WHERE compliance_score < 70
