WITH priced AS (
    SELECT sale_id, product_id, sale_year,
           sign(total_amount) * (((abs(total_amount)::DECIMAL(38, 2) * 200)::HUGEINT + quantity)
                                 // (2::BIGINT * quantity)) AS cents
    FROM bucketed_sales WHERE quantity > 0 AND product_id IS NOT NULL AND sale_date IS NOT NULL
),
medians AS (
    SELECT product_id, sale_year, list(cents ORDER BY cents)[(count(*) + 1) // 2] AS middle
    FROM priced GROUP BY ALL
)
SELECT sale_id, product_id, sale_year, cents / 100 AS unit_price, middle / 100 AS median_price
FROM priced JOIN medians USING (product_id, sale_year)
WHERE middle > 0 AND (cents > 3 * middle OR 3 * cents < middle)
