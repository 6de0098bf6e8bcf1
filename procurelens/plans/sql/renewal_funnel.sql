pv AS (SELECT vendor_id, sum(contract_renewed) AS ren, max(churned) AS ch FROM c_outcomes GROUP BY vendor_id),
s AS (
  SELECT 1 AS stage_order, 'all_vendors' AS stage, (SELECT count(DISTINCT vendor_id) FROM c_vendors) AS vendors
  UNION ALL SELECT 2, 'with_outcomes', (SELECT count(*) FROM pv)
  UNION ALL SELECT 3, 'renewed_1', (SELECT count(*) FROM pv WHERE ren >= 1)
  UNION ALL SELECT 4, 'renewed_4', (SELECT count(*) FROM pv WHERE ren >= 4)
  UNION ALL SELECT 5, 'loyal', (SELECT count(*) FROM pv WHERE ren >= 4 AND ch <> 1))
SELECT CAST(stage_order AS INTEGER) AS stage_order, stage, vendors,
       round(100.0 * vendors / greatest((SELECT count(DISTINCT vendor_id) FROM c_vendors), 1), 1) AS pct_of_total,
       coalesce(lag(vendors) OVER (ORDER BY stage_order) - vendors, 0) AS drop_off
FROM s
