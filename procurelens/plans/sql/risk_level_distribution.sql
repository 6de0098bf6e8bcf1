SELECT risk_level, count(*) AS vendors,
       100.0 * count(*) / (SELECT count(*) FROM scorecard WHERE risk_level IS NOT NULL) AS share_pct
FROM scorecard WHERE risk_level IS NOT NULL GROUP BY risk_level
