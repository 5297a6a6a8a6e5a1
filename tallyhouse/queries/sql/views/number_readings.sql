SELECT text, CAST(trunc(exact) AS INTEGER) AS units, CAST(round(exact, 2) AS DECIMAL(18, 2)) AS money
FROM (
    SELECT text, TRY_CAST(trim(text, E' \t\r\n') AS DECIMAL(38, 9)) AS exact
    FROM (SELECT DISTINCT unnest([qty_text, total_text]) AS text FROM raw_txns)
    WHERE regexp_full_match(trim(text, E' \t\r\n'), '[+-]?[0-9]{1,9}(\.[0-9]{1,9})?')
)
