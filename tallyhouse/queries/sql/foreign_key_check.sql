WITH broken AS (
    SELECT sale_id, 'product_id' AS key_column, product_id AS key_value
    FROM wh_sales ANTI JOIN wh_products USING (product_id)
    UNION ALL
    SELECT sale_id, 'rep_id', rep_id FROM wh_sales ANTI JOIN wh_reps USING (rep_id)
    UNION ALL
    SELECT sale_id, 'customer_id', customer_id FROM wh_sales ANTI JOIN wh_customers USING (customer_id)
)
SELECT *, CASE WHEN key_value IS NULL THEN 'missing' ELSE 'unknown' END AS problem FROM broken
