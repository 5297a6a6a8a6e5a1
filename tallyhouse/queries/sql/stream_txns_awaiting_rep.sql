WITH waiting AS (
    SELECT DISTINCT source_file, record_no, rep_id, arrived_at
    FROM typed_txns ANTI JOIN wh_reps USING (rep_id) WHERE rep_id IS NOT NULL
)
SELECT waiting.source_file, waiting.record_no, waiting.rep_id,
       timezone('UTC', min(rep.arrived_at)) AS announced_at,
       CASE WHEN min(rep.arrived_at) <= waiting.arrived_at THEN 'known'
            WHEN min(rep.arrived_at) > waiting.arrived_at THEN 'released' ELSE 'unmatched' END AS status
FROM waiting LEFT JOIN typed_reps AS rep
    ON rep.rep_id = waiting.rep_id AND rep.arrived_at <= waiting.arrived_at + INTERVAL 720 HOURS
GROUP BY waiting.source_file, waiting.record_no, waiting.rep_id, waiting.arrived_at
