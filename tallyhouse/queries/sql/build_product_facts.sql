SELECT * EXCLUDE (sale_count) REPLACE (total_amount_sold::DOUBLE AS total_amount_sold)
FROM product_quarters
