SELECT * FROM upserted_reps
