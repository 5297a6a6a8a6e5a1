WITH used AS (
    SELECT 'products' AS dimension_name, product_id AS row_id, sale_id, sale_date
    FROM wh_products LEFT JOIN wh_sales USING (product_id)
    UNION ALL
    SELECT 'reps', rep_id, sale_id, sale_date FROM wh_reps LEFT JOIN wh_sales USING (rep_id)
    UNION ALL
    SELECT 'customers', customer_id, sale_id, sale_date
    FROM wh_customers LEFT JOIN wh_sales USING (customer_id)
)
SELECT dimension_name, row_id, max(sale_date) AS last_sale_date, count(sale_id) AS sale_count
FROM used GROUP BY ALL
HAVING last_sale_date IS NULL OR year(last_sale_date) < (SELECT year(max(sale_date)) FROM wh_sales)
