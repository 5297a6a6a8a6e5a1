SELECT rep_name, total::DOUBLE AS total_sales, sale_year
FROM rep_years ORDER BY sale_year, total DESC, rep_name
