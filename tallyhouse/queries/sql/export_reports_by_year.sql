WITH reps AS (SELECT sale_year, count(*) AS rep_rows FROM rep_years GROUP BY ALL),
products AS (
    SELECT sale_year, count(DISTINCT (product_name, quarter)) AS product_rows
    FROM product_sales GROUP BY ALL
)
SELECT sale_year, row_number() OVER (ORDER BY sale_year) AS year_position, rep_rows,
       coalesce(product_rows, 0) AS product_rows, 'Top 5 Sales Reps in ' || sale_year AS rep_title,
       'Total Sold by Quarter for Each Product - ' || sale_year AS product_title
FROM reps LEFT JOIN products USING (sale_year)
