SELECT sale_year, currency, count(*) AS sale_count, sum(total_amount)::DOUBLE AS total_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY sale_year) AS sale_share
FROM feed_sales GROUP BY sale_year, currency
