SELECT rep_name, sale_year, sum(total_amount) AS total, count(DISTINCT quarter) AS quarters,
       count(*) AS sales
FROM rep_sales GROUP BY ALL
