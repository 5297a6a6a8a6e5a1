SELECT * EXCLUDE (arrived_at) FROM raw_txns
