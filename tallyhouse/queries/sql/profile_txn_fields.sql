WITH fields AS (
    SELECT date_trunc('month', timezone('UTC', arrived_at))::DATE AS arrival_month, unnest([
        {'field_name': 'txn_id', 'kind': 'id', 'text': txn_id, 'tags': 1},
        {'field_name': 'rep_id', 'kind': 'id', 'text': rep_id, 'tags': 1},
        {'field_name': 'customer_name', 'kind': 'text', 'text': customer_name[1],
         'tags': len(customer_name)},
        {'field_name': 'country', 'kind': 'text', 'text': country[1], 'tags': len(country)},
        {'field_name': 'sale_date', 'kind': 'date', 'text': sale.sale_date[1],
         'tags': len(sale.sale_date)},
        {'field_name': 'product_name', 'kind': 'text', 'text': sale.product_name[1],
         'tags': len(sale.product_name)},
        {'field_name': 'qty', 'kind': 'number', 'text': sale.qty[1], 'tags': len(sale.qty)},
        {'field_name': 'total', 'kind': 'number', 'text': sale.total[1].amount,
         'tags': len(sale.total)}
    ], recursive := true)
    FROM txn_records
),
readable AS (
    SELECT 'id' AS kind, text FROM id_readings
    UNION ALL SELECT 'number', text FROM number_readings
    UNION ALL SELECT 'date', text FROM date_readings WHERE day IS NOT NULL
)
SELECT arrival_month, field_name, count(*) AS row_count,
       count(*) FILTER (fields.text IS NULL) AS missing_count,
       count(*) FILTER (fields.text = '') AS empty_count,
       count(*) FILTER (fields.kind <> 'text' AND fields.text <> '' AND readable.text IS NULL)
           AS unreadable_count,
       count(*) FILTER (tags > 1) AS repeated_count
FROM fields LEFT JOIN readable ON readable.kind = fields.kind AND readable.text = fields.text
GROUP BY ALL
