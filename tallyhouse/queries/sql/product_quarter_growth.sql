WITH sold AS (
    SELECT product_name, sale_year * 4 + quarter(sale_date) - 1 AS period, sum(total_amount) AS amount
    FROM product_sales WHERE sale_date IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT product_name, unnest(generate_series(min(period), max(period))) AS period
    FROM sold GROUP BY product_name
),
filled AS (
    SELECT product_name, period, sum(amount) AS amount,
           lag(sum(amount), 1) OVER history AS quarter_ago, lag(sum(amount), 4) OVER history AS year_ago
    FROM (SELECT * FROM sold UNION ALL SELECT *, 0 FROM calendar) GROUP BY product_name, period
    WINDOW history AS (PARTITION BY product_name ORDER BY period)
)
SELECT product_name, (period // 4)::INTEGER AS sale_year, 'Q' || (period % 4 + 1) AS quarter,
       amount::DOUBLE AS total_sold,
       CASE WHEN quarter_ago > 0 THEN (amount - quarter_ago) / quarter_ago END AS quarter_growth,
       CASE WHEN year_ago > 0 THEN (amount - year_ago) / year_ago END AS year_growth
FROM filled
