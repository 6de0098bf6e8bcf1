b AS (SELECT s.*, CASE WHEN s.category IN (SELECT category FROM industry_targets) THEN s.category ELSE 'All Industries' END AS benchmark_category
      FROM scorecard s),
f AS (SELECT vendor_id, 100 * CAST(sum(cost_savings) AS DOUBLE) / nullif(CAST(sum(total_spend) AS DOUBLE), 0) AS savings_rate
      FROM c_fin GROUP BY vendor_id)
SELECT b.vendor_id, b.benchmark_category, b.avg_performance - t.avg_performance_benchmark AS performance_gap,
       f.savings_rate, f.savings_rate - t.cost_savings_target AS savings_gap,
       b.avg_performance >= t.top_performer_threshold AS top_performer, b.overall_risk > t.risk_threshold AS over_risk
FROM b LEFT JOIN industry_targets t ON t.category = b.benchmark_category LEFT JOIN f USING (vendor_id)
