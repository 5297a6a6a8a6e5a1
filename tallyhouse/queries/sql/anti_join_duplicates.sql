SELECT * FROM wh_customers ANTI JOIN lowest_customers USING (customer_id)
