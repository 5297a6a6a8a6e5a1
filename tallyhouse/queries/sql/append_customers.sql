WITH staged AS (
    SELECT customer_name, country, (SELECT coalesce(max(customer_id), 0) FROM wh_customers)
           + row_number() OVER (ORDER BY source_file, record_no) AS customer_id
    FROM raw_txns
)
SELECT customer_id, customer_name, country, false AS is_new FROM wh_customers
UNION ALL
SELECT min(staged.customer_id), staged.customer_name, staged.country, true
FROM staged ANTI JOIN wh_customers AS stored
    ON stored.customer_name IS NOT DISTINCT FROM staged.customer_name
   AND stored.country IS NOT DISTINCT FROM staged.country
GROUP BY staged.customer_name, staged.country
