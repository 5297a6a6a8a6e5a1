SELECT sale_id, rep_id, sale_date, total_amount::DOUBLE AS total_amount, rep_name FROM rep_sales
