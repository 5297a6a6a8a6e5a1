SELECT product_id, product_name, sum(total_amount) AS total_amount_sold, quarter, sale_year,
       sum(quantity)::BIGINT AS total_units_sold_per_region, territory, count(*) AS sale_count
FROM product_sales GROUP BY ALL
