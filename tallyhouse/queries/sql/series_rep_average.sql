SELECT rep_name, row_number() OVER (PARTITION BY rep_name ORDER BY sale_year) AS position,
       sale_year, total::DOUBLE / quarters AS average_sales
FROM rep_years
