SELECT rep_id, sale_year, quarter, sum(total_amount)::DOUBLE AS total_sales, commission,
       total_sales * commission AS commission_amount
FROM rep_sales GROUP BY rep_id, sale_year, quarter, commission
