SELECT count(*) AS vendors, count(*) FILTER (WHERE compliance_status = 'Compliant') AS compliant,
       count(*) FILTER (WHERE compliance_status = 'Non-Compliant') AS non_compliant, avg(audit_score) AS mean_score
FROM latest_audit
