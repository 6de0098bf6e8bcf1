SELECT vendor_id, quarter, fin_id, total_spend, cost_savings, last_modified FROM c_fin
