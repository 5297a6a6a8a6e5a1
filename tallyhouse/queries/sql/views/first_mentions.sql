SELECT source_file, record_no, tag_no::INTEGER AS tag_no, product_name
FROM (
    SELECT source_file, record_no, generate_subscripts(sale.product_name, 1) AS tag_no,
           unnest(sale.product_name) AS product_name
    FROM txn_records
)
WHERE product_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_file, product_name ORDER BY record_no, tag_no) = 1
