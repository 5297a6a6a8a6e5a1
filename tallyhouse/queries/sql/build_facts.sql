SELECT 'product_facts' AS table_name, count(*) AS row_count FROM product_quarters
UNION ALL SELECT 'rep_facts', count(*) FROM rep_quarters
