SELECT source_file, record_no, txn_id, rep_id, customer_name, country, product_name, sale_date,
       strftime(sale_date, '%m') AS sale_month, quarter, sale_year, quantity,
       total_amount::DOUBLE AS total_amount,
       quantity IS NOT NULL AND total_amount IS NOT NULL AS loadable
FROM typed_txns
