WITH gaps AS (
    SELECT customer_id, product_id, sale_date,
           sale_date - lag(sale_date) OVER (PARTITION BY customer_id, product_id ORDER BY sale_date) AS gap
    FROM wh_sales
    WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY customer_id, product_id, sale_date
)
SELECT customer_id, product_id, count(*) AS order_days, max(sale_date) AS last_order_date,
       median(gap)::DOUBLE AS median_gap, max(gap)::INTEGER AS longest_gap
FROM gaps GROUP BY ALL HAVING order_days > 1
