SELECT * FROM typed_txns WHERE quantity IS NOT NULL AND total_amount IS NOT NULL
