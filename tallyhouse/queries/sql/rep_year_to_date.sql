WITH days AS (
    SELECT rep_id, sale_year, sale_date, strftime(sale_date, '%m%d') AS month_day,
           sum(total_amount) AS amount,
           sum(sum(total_amount)) OVER (PARTITION BY rep_id, sale_year ORDER BY sale_date) AS so_far
    FROM rep_sales WHERE sale_date IS NOT NULL GROUP BY rep_id, sale_year, sale_date
)
SELECT days.rep_id, days.sale_date, days.amount::DOUBLE AS day_amount,
       days.so_far::DOUBLE AS ytd_amount, coalesce(earlier.so_far, 0)::DOUBLE AS prior_ytd_amount
FROM days ASOF LEFT JOIN days AS earlier
    ON earlier.rep_id = days.rep_id AND earlier.sale_year = days.sale_year - 1
   AND days.month_day >= earlier.month_day
