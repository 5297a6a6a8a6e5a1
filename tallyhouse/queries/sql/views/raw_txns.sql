SELECT source_file, record_no, arrived_at, txn_id, rep_id,
       customer_name[1] AS customer_name, country[1] AS country,
       sale.sale_date[1] AS date_text, sale.product_name[1] AS product_name,
       sale.qty[1] AS qty_text, sale.total[1].amount AS total_text,
       sale.total[1].currency AS currency
FROM txn_records
