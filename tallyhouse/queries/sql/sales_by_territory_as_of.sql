WITH postings AS (
    SELECT rep_id, territory, timezone('UTC', arrived_at)::DATE AS day,
           row_number() OVER newest_first AS age, first_value(territory) OVER newest_first AS latest
    FROM typed_reps
    WINDOW newest_first AS (PARTITION BY rep_id ORDER BY arrived_at DESC, source_file DESC, record_no DESC)
),
placed AS (
    SELECT territory, latest, total_amount
    FROM (SELECT *, row_number() OVER () AS sale_no FROM feed_sales) AS sold
    JOIN postings ON postings.rep_id = sold.rep_id AND postings.day <= sold.sale_date
    QUALIFY age = min(age) OVER (PARTITION BY sale_no)
)
SELECT territory AS territory_then, latest AS territory_now, count(*) AS sale_count,
       sum(total_amount)::DOUBLE AS total_amount
FROM placed GROUP BY ALL
