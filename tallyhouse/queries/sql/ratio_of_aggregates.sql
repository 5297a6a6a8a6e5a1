SELECT rep_name, sale_year, total::DOUBLE / quarters AS per_quarter, total::DOUBLE / sales AS per_sale
FROM rep_years
