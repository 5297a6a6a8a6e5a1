WITH dated AS (
    SELECT customer_id, total_amount, sale_date,
           date_trunc('quarter', min(sale_date) OVER (PARTITION BY customer_id)) AS cohort
    FROM wh_sales JOIN wh_customers USING (customer_id) WHERE sale_date IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
SELECT year(cohort)::INTEGER AS cohort_year, 'Q' || quarter(cohort) AS cohort_quarter,
       date_diff('quarter', cohort, sale_date)::INTEGER AS quarters_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention, sum(total_amount)::DOUBLE AS total_amount
FROM dated JOIN sizes USING (cohort) GROUP BY cohort, quarters_since, cohort_size
