SELECT text, CAST(try_strptime(replace(trim(text, E' \t\r\n'), '-', '/'), '%m/%d/%Y') AS DATE) AS day
FROM (SELECT DISTINCT date_text AS text FROM raw_txns)
WHERE regexp_full_match(trim(text, E' \t\r\n'), '[0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4}')
  AND text NOT LIKE '%0000%'
