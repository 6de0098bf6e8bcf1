SELECT assessment_date, avg(overall_risk) AS mean_overall, avg(financial_risk) AS mean_financial,
       count(DISTINCT vendor_id) AS vendors
FROM c_risk GROUP BY assessment_date
