SELECT date_text, count(*) AS row_count, day AS sale_date
FROM raw_txns LEFT JOIN date_readings ON text = date_text GROUP BY ALL
