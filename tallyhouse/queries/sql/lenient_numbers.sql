SELECT text, count(*) AS row_count, units AS as_units, money::DOUBLE AS as_money
FROM (SELECT unnest([qty_text, total_text]) AS text FROM raw_txns)
LEFT JOIN number_readings USING (text) GROUP BY ALL
