SELECT product_name, sale_year, quarter, sum(total_amount)::DOUBLE AS total_sold
FROM product_sales GROUP BY ALL
