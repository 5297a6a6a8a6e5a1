SELECT source_file, record_no, txn_id, count(*) OVER same AS deliveries,
       count(DISTINCT source_file) OVER same AS file_count
FROM raw_txns
WINDOW same AS (
    PARTITION BY txn_id, rep_id, customer_name, country, date_text, product_name, qty_text, total_text
)
QUALIFY row_number() OVER (same ORDER BY arrived_at, source_file, record_no) = 1
