SELECT CAST(row_number() OVER (ORDER BY contract_value DESC NULLS LAST, vendor_id) AS INTEGER) AS rank,
       vendor_id, vendor_name, contract_value
FROM c_vendors ORDER BY contract_value DESC NULLS LAST, vendor_id LIMIT 10
