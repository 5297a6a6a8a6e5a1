WITH lowest AS (SELECT product_name, min(product_id) AS product_id FROM extended_products GROUP BY ALL),
all_sales AS (
    SELECT * FROM bucketed_sales
    UNION ALL BY NAME
    SELECT * EXCLUDE (product_name) FROM feed_sales JOIN lowest USING (product_name)
)
SELECT product_id, product_name, sum(total_amount)::DOUBLE AS total_amount_sold, quarter, sale_year,
       sum(quantity)::BIGINT AS total_units_sold_per_region, territory, count(*) AS sale_count
FROM all_sales JOIN extended_products USING (product_id) JOIN upserted_reps USING (rep_id)
GROUP BY ALL
