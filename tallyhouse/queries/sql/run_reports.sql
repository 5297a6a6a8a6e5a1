SELECT 'rep_sales' AS report, rep_name AS subject, sale_year, NULL::VARCHAR AS quarter,
       NULL::VARCHAR AS territory, total::DOUBLE AS measure
FROM rep_years
UNION ALL
SELECT 'product_sales', product_name, sale_year, quarter, NULL, sum(total_amount)::DOUBLE
FROM product_sales GROUP BY product_name, sale_year, quarter
UNION ALL
SELECT 'product_units', product_name, NULL, NULL, territory, sum(quantity)::DOUBLE
FROM product_sales GROUP BY product_name, territory
UNION ALL
SELECT 'rep_average', rep_name, sale_year, NULL, NULL, total::DOUBLE / quarters FROM rep_years
