WITH returned AS (
    SELECT customer_id, product_id, sale_date AS return_date, -sum(quantity)::BIGINT AS returned_units,
           -sum(total_amount)::DOUBLE AS refunded_amount
    FROM wh_sales WHERE quantity < 0 GROUP BY ALL
),
ordered AS (
    SELECT customer_id, product_id, sale_date AS order_date, sum(quantity)::BIGINT AS ordered_units
    FROM wh_sales WHERE quantity > 0 AND sale_date IS NOT NULL GROUP BY ALL
),
matched AS (
    SELECT returned.*, order_date, ordered_units,
           (SELECT sum(earlier.returned_units)::BIGINT FROM returned AS earlier
            WHERE earlier.customer_id = returned.customer_id AND earlier.product_id = returned.product_id
              AND earlier.return_date BETWEEN order_date AND returned.return_date) AS returned_since_order
    FROM returned ASOF LEFT JOIN ordered
        ON ordered.customer_id = returned.customer_id AND ordered.product_id = returned.product_id
       AND return_date >= order_date
)
SELECT *,
       CASE WHEN customer_id IS NULL OR product_id IS NULL OR return_date IS NULL THEN 'untraceable'
            WHEN order_date IS NULL THEN 'no_order'
            WHEN returned_since_order > ordered_units THEN 'exceeds_order' ELSE 'covered' END AS status
FROM matched
