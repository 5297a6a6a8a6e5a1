SELECT source_file, rep_id, record_no, concat_ws(' ', first_name, last_name) AS rep_name,
       territory, commission, count(DISTINCT record_no) OVER same - 1 AS replaced
FROM typed_reps WHERE rep_id IS NOT NULL
WINDOW same AS (PARTITION BY source_file, rep_id)
QUALIFY row_number() OVER (same ORDER BY record_no DESC) = 1
