SELECT product_name, territory, sum(quantity)::BIGINT AS total_units_sold
FROM product_sales GROUP BY ALL
