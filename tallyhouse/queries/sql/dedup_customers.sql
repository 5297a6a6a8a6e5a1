WITH mapped AS (
    SELECT *, min(customer_id) OVER (PARTITION BY customer_name, country) AS kept_id FROM wh_customers
)
SELECT kept_id AS customer_id, customer_name, country,
       count(DISTINCT mapped.customer_id) - 1 AS removed_rows, count(sale_id) AS sale_count,
       count(sale_id) FILTER (mapped.customer_id <> kept_id) AS moved_sales
FROM mapped LEFT JOIN wh_sales USING (customer_id) GROUP BY kept_id, customer_name, country
