SELECT strftime(sale_date, '%m') AS sale_month, count(*) AS sale_count,
       sum(total_amount)::DOUBLE AS total_amount
FROM wh_sales GROUP BY ALL
