SELECT text, CAST(trim(text, E' \t\r\n') AS BIGINT) AS id
FROM (SELECT DISTINCT unnest([txn_id, rep_id]) AS text FROM txn_records)
WHERE regexp_full_match(trim(text, E' \t\r\n'), '[0-9]{1,18}')
