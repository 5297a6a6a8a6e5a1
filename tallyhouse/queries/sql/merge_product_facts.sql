WITH all_sales AS (
    SELECT *, false AS is_new FROM bucketed_sales
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM feed_sales JOIN lowest_products USING (product_name)
)
SELECT product_id, wh_products.product_name, sale_year, quarter, territory,
       sum(total_amount)::DOUBLE AS total_amount_sold,
       sum(quantity)::BIGINT AS total_units_sold_per_region,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM all_sales JOIN wh_products USING (product_id) JOIN wh_reps USING (rep_id) GROUP BY ALL
