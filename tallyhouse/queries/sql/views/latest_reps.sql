SELECT rep_id, first_name, last_name, territory, commission, arrived_at
FROM typed_reps
WHERE rep_id IS NOT NULL AND commission IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY rep_id ORDER BY arrived_at DESC, source_file DESC, record_no DESC
) = 1
