SELECT product_name,
       row_number() OVER (PARTITION BY product_name ORDER BY territory NULLS FIRST) AS position,
       territory, sum(quantity)::BIGINT AS total_units_sold
FROM product_sales GROUP BY product_name, territory
