profile AS (
  SELECT s.vendor_id, s.vendor_name, s.avg_performance, s.avg_on_time, s.avg_quality,
         CASE WHEN (SELECT count(*) FROM c_audits) > 0 THEN a.audit_score ELSE s.avg_performance END AS compliance_score
  FROM scorecard s LEFT JOIN latest_audit a USING (vendor_id)),
profile2 AS (
  SELECT *, (coalesce(compliance_score, 0) + coalesce(avg_on_time, 0) + coalesce(avg_quality, 0) + coalesce(avg_performance, 0))
            / nullif((compliance_score IS NOT NULL)::INT + (avg_on_time IS NOT NULL)::INT + (avg_quality IS NOT NULL)::INT
                     + (avg_performance IS NOT NULL)::INT, 0) AS composite_score
  FROM profile),
var AS (SELECT vendor_id, sum(CAST(actual_cost - contract_value AS DOUBLE)) AS cv FROM c_fin GROUP BY vendor_id)
,
facts AS (
  SELECT 'vendor_count' AS fact, NULL::BIGINT AS vendor_id, CAST(count(DISTINCT vendor_id) AS DOUBLE) AS value FROM profile2
  UNION ALL SELECT 'mean_compliance', NULL, avg(compliance_score) FROM profile2 HAVING avg(compliance_score) IS NOT NULL
  UNION ALL (SELECT 'top_cost_variance', vendor_id, cv FROM var WHERE cv IS NOT NULL ORDER BY cv DESC, vendor_id LIMIT 1)
  UNION ALL (SELECT 'best_composite', vendor_id, composite_score FROM profile2 WHERE composite_score IS NOT NULL ORDER BY composite_score DESC, vendor_id LIMIT 1)
  UNION ALL (SELECT 'worst_composite_' || CAST(row_number() OVER (ORDER BY composite_score, vendor_id) AS VARCHAR), vendor_id, composite_score
             FROM profile2 WHERE composite_score IS NOT NULL ORDER BY composite_score, vendor_id LIMIT 3)
  UNION ALL (SELECT 'best_on_time', vendor_id, avg_on_time FROM profile2 WHERE avg_on_time IS NOT NULL ORDER BY avg_on_time DESC, vendor_id LIMIT 1)
  UNION ALL (SELECT 'best_quality', vendor_id, avg_quality FROM profile2 WHERE avg_quality IS NOT NULL ORDER BY avg_quality DESC, vendor_id LIMIT 1))
SELECT * FROM facts
