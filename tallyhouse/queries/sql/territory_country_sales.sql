SELECT sale_year, territory, country, count(*) AS sale_count,
       count(DISTINCT customer_id) AS customer_count, count(DISTINCT rep_id) AS rep_count,
       sum(total_amount)::DOUBLE AS total_amount
FROM rep_sales JOIN wh_customers USING (customer_id) GROUP BY ALL
