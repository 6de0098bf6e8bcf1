lo AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY vendor_id ORDER BY quarter DESC, outcome_id DESC) AS rn FROM c_outcomes) WHERE rn = 1)
SELECT (SELECT count(*) FROM lo) AS vendors, (SELECT CAST(sum(contract_renewed) AS BIGINT) FROM lo) AS renewals,
       (SELECT CAST(sum(escalation_flag) AS BIGINT) FROM lo) AS escalations,
       (SELECT CAST(sum(sla_breach_flag) AS BIGINT) FROM lo) AS sla_breaches,
       (SELECT count(DISTINCT vendor_id) FROM c_outcomes WHERE churned = 1) AS ever_churned
