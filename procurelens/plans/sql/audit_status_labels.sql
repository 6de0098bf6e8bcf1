SELECT compliance_id, vendor_id, audit_score, derived_status, compliance_status AS stored_status,
       coalesce(derived_status <> compliance_status, false) AS mismatch
FROM (SELECT *, CASE WHEN audit_score IS NULL THEN NULL WHEN audit_score >= 80 THEN 'Compliant'
                     WHEN audit_score >= 65 THEN 'Under Review' ELSE 'Non-Compliant' END AS derived_status FROM c_audits)
