WITH revenue AS (
    SELECT customer_id, country, sum(total_amount) AS amount
    FROM wh_sales JOIN wh_customers USING (customer_id) GROUP BY ALL HAVING amount > 0
)
SELECT customer_id, country, amount::DOUBLE AS total_amount,
       row_number() OVER best_first AS overall_rank,
       row_number() OVER (PARTITION BY country ORDER BY amount DESC, customer_id) AS country_rank,
       sum(amount) OVER best_first / sum(amount) OVER () AS cumulative_share
FROM revenue WINDOW best_first AS (ORDER BY amount DESC, customer_id)
