WITH staged AS (
    SELECT product_name, (SELECT coalesce(max(product_id), 0) FROM wh_products)
           + row_number() OVER (ORDER BY source_file, record_no, tag_no) AS product_id
    FROM first_mentions
)
SELECT product_id, product_name, false AS is_new FROM wh_products
UNION ALL
SELECT min(product_id), product_name, true
FROM staged ANTI JOIN wh_products USING (product_name) GROUP BY product_name
