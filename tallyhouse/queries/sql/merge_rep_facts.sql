WITH all_sales AS (
    SELECT *, false AS is_new FROM bucketed_sales
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM feed_sales
)
SELECT concat_ws(' ', first_name, last_name) AS rep_name, sale_year, quarter,
       sum(total_amount)::DOUBLE AS total_amount_sold,
       sum(total_amount)::DOUBLE / count(*) AS average_amount_sold,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM all_sales JOIN wh_reps USING (rep_id) GROUP BY ALL
