SELECT * EXCLUDE (arrived_at), timezone('UTC', arrived_at) AS updated_at FROM latest_reps
