SELECT rep_name, total::DOUBLE AS total_sales, sale_year,
       row_number() OVER (ORDER BY sale_year, total DESC, rep_name) AS row_no
FROM rep_years
