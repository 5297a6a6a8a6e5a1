SELECT sale_year, dense_rank() OVER (ORDER BY sale_year) AS year_position, rep_name,
       row_number() OVER (PARTITION BY sale_year ORDER BY total, rep_name) AS position
FROM rep_years
