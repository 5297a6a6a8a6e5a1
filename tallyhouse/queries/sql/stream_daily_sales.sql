SELECT sale_date, count(*) AS sale_count, sum(amount)::DOUBLE AS total_amount,
       count(*) FILTER (delay > 30) AS late_count, sum(if(delay > 30, amount, 0))::DOUBLE AS late_amount,
       max(delay)::INTEGER AS max_delay_days
FROM (
    SELECT sale_date, total_amount AS amount, timezone('UTC', arrived_at)::DATE - sale_date AS delay
    FROM feed_sales WHERE sale_date IS NOT NULL
)
GROUP BY sale_date
