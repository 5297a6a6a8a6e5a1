WITH pairs AS (
    SELECT territory, product_name, sum(quantity)::BIGINT AS total_units
    FROM product_sales GROUP BY ALL HAVING total_units > 0
)
SELECT territory,
       row_number() OVER (PARTITION BY territory ORDER BY total_units DESC, product_name NULLS FIRST)
           AS units_rank,
       product_name, total_units,
       total_units / sum(total_units) OVER (PARTITION BY territory) AS territory_share,
       territory_share / (sum(total_units) OVER (PARTITION BY product_name) / sum(total_units) OVER ())
           AS demand_index
FROM pairs QUALIFY units_rank <= 10
