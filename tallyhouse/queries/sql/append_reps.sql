WITH marked AS (
    SELECT source_file, rep_id,
           bool_or(rep_id IS NULL OR commission IS NULL) OVER (PARTITION BY source_file) AS is_bad
    FROM typed_reps
),
claims AS (
    SELECT *, min(source_file) FILTER (NOT is_bad) OVER (PARTITION BY rep_id) AS first_file FROM marked
)
SELECT source_file,
       CASE WHEN bool_or(is_bad) THEN 'bad_value'
            WHEN bool_or(first_file < source_file OR stored.rep_id IS NOT NULL) THEN 'duplicate_key'
            ELSE 'loaded' END AS status,
       count(DISTINCT claims.rep_id) AS distinct_reps,
       CASE WHEN status = 'loaded' THEN distinct_reps ELSE 0 END AS reps_added
FROM claims LEFT JOIN wh_reps AS stored ON stored.rep_id = claims.rep_id
GROUP BY source_file
