WITH all_keys AS (
    SELECT 'products' AS check_name, product_name AS key_1, NULL::VARCHAR AS key_2,
           product_name IS NULL AS has_null
    FROM wh_products
    UNION ALL
    SELECT 'customers', customer_name, country, customer_name IS NULL OR country IS NULL
    FROM wh_customers
    UNION ALL
    SELECT 'reps', rep_id::VARCHAR, NULL, false FROM wh_reps
    UNION ALL
    SELECT 'reps', rep_id::VARCHAR, NULL, rep_id IS NULL
    FROM (SELECT DISTINCT source_file, rep_id FROM typed_reps)
)
SELECT check_name, key_1, key_2, count(*) AS row_count, has_null
FROM all_keys GROUP BY ALL HAVING row_count > 1 OR has_null
