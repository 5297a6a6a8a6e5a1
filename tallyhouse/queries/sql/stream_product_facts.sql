SELECT product_name, sale_year, quarter, territory, sum(total_amount)::DOUBLE AS total_amount_sold,
       sum(quantity)::BIGINT AS total_units_sold_per_region
FROM feed_sales JOIN wh_reps USING (rep_id) WHERE product_name IS NOT NULL GROUP BY ALL
