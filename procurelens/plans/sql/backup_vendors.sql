firms AS (
  SELECT s.vendor_id, s.category, coalesce(s.contract_value, 0) AS size,
         s.category IS NOT NULL AND s.status = 'Active' AND coalesce(s.risk_level, '') <> 'High'
           AND s.avg_performance >= t.avg_performance_benchmark AS sound
  FROM scorecard s LEFT JOIN industry_targets t
    ON t.category = CASE WHEN s.category IN (SELECT category FROM industry_targets) THEN s.category ELSE 'All Industries' END
)
SELECT v.vendor_id, v.category, count(o.vendor_id) AS candidates,
       coalesce((list(o.vendor_id ORDER BY abs(o.size - v.size), o.vendor_id) FILTER (WHERE o.vendor_id IS NOT NULL))[1:3], []) AS backups
FROM firms v LEFT JOIN firms o ON o.sound AND o.category = v.category AND o.vendor_id <> v.vendor_id
GROUP BY v.vendor_id, v.category
