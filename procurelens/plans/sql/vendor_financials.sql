SELECT v.vendor_id, v.vendor_name, CAST(f.s AS DOUBLE) AS total_spend, CAST(f.sv AS DOUBLE) AS total_savings,
       f.invoices, f.overdue, f.payment_days_avg, f.roi_avg,
       CAST(f.s - f.sv AS DOUBLE) AS planned_cost, CAST(f.s AS DOUBLE) AS actual_cost,
       CAST(f.s - (f.s - f.sv) AS DOUBLE) AS cost_variance
FROM c_vendors v LEFT JOIN (
  SELECT vendor_id, sum(total_spend) AS s, sum(cost_savings) AS sv, sum(invoice_count) AS invoices,
         sum(overdue_invoices) AS overdue, avg(payment_days) AS payment_days_avg, avg(roi_score) AS roi_avg
  FROM c_fin GROUP BY vendor_id) f USING (vendor_id)
