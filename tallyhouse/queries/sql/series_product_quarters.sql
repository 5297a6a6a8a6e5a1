SELECT sale_year, product_name,
       row_number() OVER (PARTITION BY sale_year, product_name ORDER BY quarter) AS position,
       quarter, sum(total_amount)::DOUBLE AS total_sold
FROM product_sales GROUP BY sale_year, product_name, quarter
