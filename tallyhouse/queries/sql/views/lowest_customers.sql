SELECT customer_name, country, min(customer_id) AS customer_id FROM wh_customers GROUP BY ALL
