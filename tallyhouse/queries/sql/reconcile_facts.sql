WITH marked AS (
    SELECT *, coalesce(rep_id IN (SELECT rep_id FROM wh_reps), false) AS has_rep,
           coalesce(product_id IN (SELECT product_id FROM wh_products), false) AS has_product
    FROM bucketed_sales
)
SELECT sale_year, quarter, count(*) AS sale_count, sum(total_amount)::DOUBLE AS sales_amount,
       sum(if(has_rep, total_amount, 0))::DOUBLE AS rep_facts_amount,
       sum(if(has_rep AND has_product, total_amount, 0))::DOUBLE AS product_facts_amount,
       sum(if(has_rep, 0, total_amount))::DOUBLE AS no_rep_amount,
       sum(if(has_rep AND NOT has_product, total_amount, 0))::DOUBLE AS no_product_amount
FROM marked GROUP BY ALL
