m AS (SELECT CAST(date_trunc('month', opened_at AT TIME ZONE 'UTC') AS DATE) AS month, financial_impact
      FROM issue_tickets WHERE opened_at IS NOT NULL),
spine AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m)
SELECT s.month, coalesce(CAST(sum(m.financial_impact) AS DOUBLE), 0.0) AS total, count(m.month) AS issues
FROM spine s LEFT JOIN m USING (month) GROUP BY s.month
