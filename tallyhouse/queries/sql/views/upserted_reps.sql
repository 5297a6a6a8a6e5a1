SELECT latest.* EXCLUDE (arrived_at),
       CASE WHEN stored.rep_id IS NULL THEN 'inserted'
            WHEN (latest.first_name, latest.last_name, latest.territory, latest.commission)
                 IS DISTINCT FROM (stored.first_name, stored.last_name, stored.territory, stored.commission)
            THEN 'updated' ELSE 'unchanged' END AS change_type
FROM latest_reps AS latest LEFT JOIN wh_reps AS stored ON stored.rep_id = latest.rep_id
UNION ALL
SELECT *, 'unchanged' FROM wh_reps ANTI JOIN latest_reps USING (rep_id)
