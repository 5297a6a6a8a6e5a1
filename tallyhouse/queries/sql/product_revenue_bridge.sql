WITH years AS (
    SELECT product_id, product_name, sale_year, sum(total_amount) AS amount, sum(quantity)::BIGINT AS units
    FROM product_sales WHERE sale_date IS NOT NULL GROUP BY ALL HAVING units > 0
)
SELECT later.product_id, later.product_name, later.sale_year, later.amount::DOUBLE AS total_amount,
       later.units AS total_units, (later.amount - earlier.amount)::DOUBLE AS amount_change,
       (later.units - earlier.units) * (earlier.amount::DOUBLE / earlier.units) AS volume_effect,
       amount_change - volume_effect AS price_effect
FROM years AS later JOIN years AS earlier
    ON earlier.product_id = later.product_id AND earlier.sale_year = later.sale_year - 1
