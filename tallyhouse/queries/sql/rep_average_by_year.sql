SELECT rep_name, sale_year, total::DOUBLE AS total_sales, quarters AS number_of_sales,
       total::DOUBLE / quarters AS average_sales,
       row_number() OVER (ORDER BY rep_name, sale_year) AS row_no
FROM rep_years
