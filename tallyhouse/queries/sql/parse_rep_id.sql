SELECT rid, count(*) AS row_count, rep_id FROM typed_reps GROUP BY ALL
