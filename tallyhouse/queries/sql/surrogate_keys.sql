SELECT source_file, record_no, row_number() OVER (ORDER BY source_file, record_no) AS row_id
FROM txn_records
