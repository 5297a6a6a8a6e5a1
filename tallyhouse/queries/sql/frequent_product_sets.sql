WITH RECURSIVE items AS (
    SELECT DISTINCT customer_id, sale_date, product_id FROM wh_sales
    WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL AND sale_date IS NOT NULL
),
baskets AS (SELECT count(DISTINCT (customer_id, sale_date)) AS total FROM items),
grown AS (
    SELECT customer_id, sale_date, [product_id] AS ids FROM items
    UNION ALL
    SELECT customer_id, sale_date, list_append(ids, product_id)
    FROM grown JOIN items USING (customer_id, sale_date) WHERE product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) * 500
            >= greatest(2500, (SELECT total FROM baskets))
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INTEGER AS set_size,
       count(*) AS basket_count, count(*) / (SELECT total FROM baskets) AS support
FROM grown WHERE len(ids) > 1 GROUP BY ids
