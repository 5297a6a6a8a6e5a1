SELECT source_file, record_no, arrived_at, txn.id AS txn_id, rep.id AS rep_id,
       customer_name, country, product_name, currency, dates.day AS sale_date,
       coalesce(year(dates.day), 0)::INTEGER AS sale_year,
       coalesce('Q' || quarter(dates.day), 'Unknown') AS quarter,
       qty.units AS quantity, total.money AS total_amount
FROM raw_txns AS raw
LEFT JOIN id_readings AS txn ON txn.text = raw.txn_id
LEFT JOIN id_readings AS rep ON rep.text = raw.rep_id
LEFT JOIN date_readings AS dates ON dates.text = raw.date_text
LEFT JOIN number_readings AS qty ON qty.text = raw.qty_text
LEFT JOIN number_readings AS total ON total.text = raw.total_text
