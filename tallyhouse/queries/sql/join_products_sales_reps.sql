SELECT sale_id, product_id, rep_id, sale_date, quantity, total_amount::DOUBLE AS total_amount,
       product_name, territory
FROM product_sales
