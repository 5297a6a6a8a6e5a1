SELECT product_id, product_name, min(product_id) OVER (PARTITION BY product_name) AS kept_id,
       kept_id <> product_id AS removed, count(sale_id) AS sale_count
FROM wh_products LEFT JOIN wh_sales USING (product_id) GROUP BY product_id, product_name
