SELECT sale_year, row_number() OVER (PARTITION BY sale_year ORDER BY total DESC, rep_name) AS sales_rank,
       rep_name, total::DOUBLE AS total_sales
FROM rep_years QUALIFY sales_rank <= 5
