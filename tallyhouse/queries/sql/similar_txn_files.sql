WITH members AS (
    SELECT DISTINCT source_file,
           [txn_id, rep_id, customer_name, country, date_text, product_name, qty_text, total_text] AS txn
    FROM raw_txns
),
sized AS (SELECT *, count(*) OVER (PARTITION BY source_file) AS size FROM members)
SELECT a.source_file AS file_a, b.source_file AS file_b, count(*) AS shared_txns,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized AS a JOIN sized AS b ON a.txn = b.txn AND a.source_file < b.source_file
GROUP BY a.source_file, b.source_file, a.size, b.size HAVING similarity >= 0.8
