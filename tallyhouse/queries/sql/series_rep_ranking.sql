SELECT sale_year, row_number() OVER (PARTITION BY sale_year ORDER BY total, rep_name) AS position,
       rep_name, total::DOUBLE AS total_sales,
       'Rep:  ' || rep_name || ' <br>Total Sales : $ ' || rtrim(rtrim(total::VARCHAR, '0'), '.') AS label
FROM rep_years
