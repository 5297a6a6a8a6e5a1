SELECT 'products' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after FROM wh_products
UNION ALL SELECT 'customers', count(*), 0 FROM wh_customers
UNION ALL SELECT 'reps', count(*), 0 FROM wh_reps
UNION ALL SELECT 'sales', count(*), 0 FROM wh_sales
