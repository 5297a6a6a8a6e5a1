WITH moves AS (
    SELECT rep_id, territory, arrived_at, row_number() OVER delivered AS place
    FROM typed_reps WHERE rep_id IS NOT NULL
    WINDOW delivered AS (PARTITION BY rep_id ORDER BY arrived_at, source_file, record_no)
    QUALIFY place = 1 OR territory IS DISTINCT FROM lag(territory) OVER delivered
)
SELECT rep_id, row_number() OVER career AS version_no, territory,
       timezone('UTC', arrived_at) AS valid_from,
       timezone('UTC', lead(arrived_at) OVER career) AS valid_to
FROM moves WINDOW career AS (PARTITION BY rep_id ORDER BY place)
