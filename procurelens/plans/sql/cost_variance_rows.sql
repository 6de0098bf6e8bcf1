SELECT fin_id, vendor_id, quarter, CAST(actual_cost - contract_value AS DOUBLE) AS cost_variance,
       actual_cost - contract_value > 0 AS over_budget
FROM c_fin
