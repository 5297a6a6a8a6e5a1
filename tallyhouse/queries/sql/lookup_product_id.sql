SELECT source_file, record_no, product_name, product_id
FROM raw_txns LEFT JOIN lowest_products USING (product_name)
