SELECT vendor_id, avg_performance, risk_level,
       CASE WHEN coalesce(avg_performance, 0) >= 80 AND risk_level IS DISTINCT FROM 'High' THEN 'Compliant'
            WHEN coalesce(avg_performance, 0) >= 60 THEN 'Needs Review' ELSE 'Non-Compliant' END AS screen
FROM scorecard
