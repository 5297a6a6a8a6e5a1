SELECT DISTINCT sale_year FROM rep_sales
