SELECT rep_id, concat_ws(' ', first_name, last_name) AS rep_name FROM wh_reps
