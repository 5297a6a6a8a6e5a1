WITH totals AS (
    SELECT sale_year, concat_ws(' ', first_name, last_name) AS rep_name, sum(total_amount) AS total
    FROM feed_sales JOIN wh_reps USING (rep_id) GROUP BY ALL
)
SELECT sale_year, row_number() OVER (PARTITION BY sale_year ORDER BY total DESC, rep_name) AS sales_rank,
       rep_name, total::DOUBLE AS total_sales
FROM totals QUALIFY sales_rank <= 5
