q AS (SELECT quarter, count(DISTINCT vendor_id) AS active_vendors, CAST(sum(churned) AS BIGINT) AS churned,
             CAST(sum(contract_renewed) AS BIGINT) AS renewals FROM c_outcomes GROUP BY quarter)
SELECT quarter, active_vendors, churned, renewals, round(100.0 * churned / active_vendors, 2) AS churn_rate_pct,
       round(100 * exp(sum(ln(1 - churned / active_vendors)) OVER (ORDER BY quarter)), 1) AS cumulative_survival_pct
FROM q
