SELECT *, (SELECT count(*) FROM scorecard) AS total_rows, CAST(ceil((SELECT count(*) FROM scorecard) / 20.0) AS BIGINT) AS total_pages
FROM scorecard ORDER BY vendor_id LIMIT 20
