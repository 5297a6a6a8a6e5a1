WITH days AS (
    SELECT customer_name, country, sale_date, count(*) AS sales, sum(total_amount) AS amount,
           sale_date - lag(sale_date) OVER (PARTITION BY customer_name, country ORDER BY sale_date) AS gap
    FROM feed_sales WHERE sale_date IS NOT NULL AND customer_name IS NOT NULL
    GROUP BY customer_name, country, sale_date
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY customer_name, country ORDER BY sale_date)
           AS spell
    FROM days
)
SELECT customer_name, country, min(sale_date) AS first_date, max(sale_date) AS last_date,
       sum(sales)::BIGINT AS sale_count, sum(amount)::DOUBLE AS total_amount
FROM numbered GROUP BY customer_name, country, spell
