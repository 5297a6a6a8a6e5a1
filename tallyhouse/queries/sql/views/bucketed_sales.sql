SELECT *, coalesce(year(sale_date), 0)::INTEGER AS sale_year,
       coalesce('Q' || quarter(sale_date), 'Unknown') AS quarter
FROM wh_sales
