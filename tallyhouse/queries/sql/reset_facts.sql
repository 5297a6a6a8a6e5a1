SELECT 'product_facts' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after
FROM product_quarters
UNION ALL SELECT 'rep_facts', count(*), 0 FROM rep_quarters
