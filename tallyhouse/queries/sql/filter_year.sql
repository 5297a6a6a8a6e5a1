SELECT rep_name, total::DOUBLE AS total_sales, sale_year
FROM rep_years QUALIFY sale_year = max(sale_year) OVER ()
