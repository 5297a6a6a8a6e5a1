SELECT source_file, record_no, date_text
FROM raw_txns LEFT JOIN date_readings ON text = date_text WHERE day IS NULL
