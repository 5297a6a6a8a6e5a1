SELECT sale_year, rep_name, 'Top 5 Sales Reps in ' || sale_year AS title,
       'Rep:  ' || rep_name || ' <br>Total Sales : $ ' || rtrim(rtrim(total::VARCHAR, '0'), '.') AS tooltip,
       if(total < 0, '-$', '$') || format('{:,}', trunc(abs(total))::BIGINT) || right(total::VARCHAR, 3)
           AS amount_label
FROM rep_years
