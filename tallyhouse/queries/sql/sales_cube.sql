SELECT CASE grouping(sale_year, quarter) WHEN 0 THEN 'quarter' WHEN 1 THEN 'year' ELSE 'all' END
           AS time_level,
       grouping(territory) = 0 AS by_territory, grouping(product_name) = 0 AS by_product,
       sale_year, quarter, territory, product_name, count(*) AS sale_count,
       sum(total_amount)::DOUBLE AS total_amount, sum(quantity)::BIGINT AS total_units
FROM product_sales GROUP BY ROLLUP (sale_year, quarter), CUBE (territory, product_name)
HAVING count(*) > 0
