WITH points AS (
    SELECT rep_id, 4 * sale_year + quarter(sale_date) AS x, sum(total_amount)::DOUBLE AS y
    FROM rep_sales WHERE sale_date IS NOT NULL GROUP BY ALL
)
SELECT rep_id, count(*) AS active_quarters, regr_slope(y, x) AS slope,
       avg(y) + regr_slope(y, x) * (max(x) - avg(x)) AS fitted_latest,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM points GROUP BY rep_id HAVING count(*) >= 3
