SELECT DISTINCT product_id, sale_date,
       (sum(quantity) OVER (PARTITION BY product_id, sale_date))::BIGINT AS day_units,
       (sum(quantity) OVER recent)::BIGINT AS trailing_units,
       count(DISTINCT customer_id) OVER recent AS trailing_customers
FROM wh_sales JOIN wh_products USING (product_id) WHERE sale_date IS NOT NULL
WINDOW recent AS (PARTITION BY product_id ORDER BY sale_date RANGE INTERVAL 27 DAYS PRECEDING)
