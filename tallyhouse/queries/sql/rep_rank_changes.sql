WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sale_year ORDER BY total DESC, rep_name) AS sales_rank
    FROM rep_years WHERE sale_year <> 0
),
runs AS (
    SELECT *, sale_year - row_number() OVER (PARTITION BY rep_name, sales_rank <= 5 ORDER BY sale_year)
           AS run
    FROM ranked
)
SELECT runs.rep_name, runs.sale_year, runs.total::DOUBLE AS total_sales, runs.sales_rank,
       earlier.sales_rank AS previous_rank,
       count(*) FILTER (runs.sales_rank <= 5) OVER (
           PARTITION BY runs.rep_name, runs.sales_rank <= 5, run ORDER BY runs.sale_year
       ) AS top_five_streak
FROM runs LEFT JOIN ranked AS earlier
    ON earlier.rep_name = runs.rep_name AND earlier.sale_year = runs.sale_year - 1
