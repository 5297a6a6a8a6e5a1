SELECT source_file, record_no, raw.customer_name, raw.country, customer_id
FROM raw_txns AS raw LEFT JOIN lowest_customers AS buyer
    ON buyer.customer_name IS NOT DISTINCT FROM raw.customer_name
   AND buyer.country IS NOT DISTINCT FROM raw.country
