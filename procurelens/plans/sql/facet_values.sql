SELECT 'category' AS column_name, list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)) AS "values", NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value FROM c_vendors
UNION ALL SELECT 'status', list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)), NULL, NULL FROM c_vendors
UNION ALL SELECT 'risk_level', list_sort(list(DISTINCT risk_level) FILTER (WHERE risk_level IS NOT NULL)), NULL, NULL FROM c_vendors
UNION ALL SELECT 'country', list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)), NULL, NULL FROM c_vendors
UNION ALL SELECT 'contract_value', [], min(CAST(contract_value AS DOUBLE)), max(CAST(contract_value AS DOUBLE)) FROM c_vendors
UNION ALL SELECT 'rating', [], min(rating), max(rating) FROM c_vendors
