SELECT (SELECT coalesce(max(sale_id), 0) FROM wh_sales)
       + row_number() OVER (ORDER BY source_file, record_no) AS sale_id,
       txn_id, product_id, rep_id, customer_id, sale_date, quantity,
       total_amount::DOUBLE AS total_amount
FROM feed_sales AS sold
LEFT JOIN lowest_products USING (product_name)
LEFT JOIN lowest_customers AS buyer
    ON buyer.customer_name IS NOT DISTINCT FROM sold.customer_name
   AND buyer.country IS NOT DISTINCT FROM sold.country
