WITH versions AS (
    SELECT txn_id, product_id, rep_id, customer_id, sale_date, quantity, total_amount, count(*) AS copies
    FROM wh_sales WHERE txn_id IS NOT NULL GROUP BY ALL
)
SELECT txn_id, sum(copies)::BIGINT AS row_count, count(*) AS distinct_sales,
       row_count - distinct_sales AS resent_rows,
       sum((copies - 1) * total_amount)::DOUBLE AS resent_amount
FROM versions GROUP BY txn_id HAVING row_count > 1
