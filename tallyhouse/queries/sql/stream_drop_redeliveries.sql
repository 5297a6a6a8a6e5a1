SELECT source_file, count(DISTINCT record_no) AS record_count, min(record_no) AS first_record_no,
       max(record_no) AS last_record_no,
       last_record_no - first_record_no + 1 - record_count AS missing_records,
       timezone('UTC', max(arrived_at)) AS last_arrived_at
FROM txn_records GROUP BY source_file
