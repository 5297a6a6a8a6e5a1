WITH own AS (
    SELECT rep_id, concat_ws(' ', first_name, last_name) AS rep_name, territory,
           coalesce(sum(total_amount), 0) AS amount
    FROM wh_reps LEFT JOIN wh_sales USING (rep_id) GROUP BY ALL
)
SELECT rep_id, rep_name, territory, count(*) OVER same AS namesakes, amount::DOUBLE AS own_sales,
       (sum(amount) OVER same)::DOUBLE AS merged_sales
FROM own WINDOW same AS (PARTITION BY rep_name) QUALIFY namesakes > 1
