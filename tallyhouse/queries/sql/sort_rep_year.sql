SELECT rep_name, sale_year, total::DOUBLE AS total_sales, quarters AS number_of_sales,
       total::DOUBLE / quarters AS average_sales
FROM rep_years ORDER BY rep_name, sale_year
