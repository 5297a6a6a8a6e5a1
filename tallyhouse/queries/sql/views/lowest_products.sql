SELECT product_name, min(product_id) AS product_id FROM wh_products GROUP BY ALL
