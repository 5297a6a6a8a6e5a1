SELECT source_file, record_no, arrived_at, rid,
       CASE WHEN regexp_full_match(id_text, '[0-9]{1,18}') THEN CAST(id_text AS BIGINT) END AS rep_id,
       person.first_name[1] AS first_name, person.last_name[1] AS last_name,
       territory[1] AS territory,
       CASE WHEN regexp_full_match(rate_text, '[+-]?[0-9]{1,9}(\.[0-9]{1,9})?')
            THEN CAST(rate_text AS DOUBLE) END AS commission
FROM (
    SELECT *, trim(regexp_replace(rid, 'r', ''), E' \t\r\n') AS id_text,
           trim(commission[1], E' \t\r\n') AS rate_text
    FROM rep_records
)
