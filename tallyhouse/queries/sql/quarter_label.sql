SELECT quarter, count(*) AS sale_count, sum(total_amount)::DOUBLE AS total_amount
FROM bucketed_sales GROUP BY ALL
