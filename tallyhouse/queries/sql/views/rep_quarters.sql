SELECT rep_name, sum(total_amount) AS total_amount_sold,
       sum(total_amount)::DOUBLE / count(*) AS average_amount_sold, quarter, sale_year,
       count(*) AS sale_count
FROM rep_sales GROUP BY ALL
