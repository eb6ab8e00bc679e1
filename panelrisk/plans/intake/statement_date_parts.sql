SELECT row_id, customer_id, year(s_2)::INTEGER AS statement_year, month(s_2)::INTEGER AS statement_month,
       day(s_2)::INTEGER AS statement_day, (isodow(s_2) - 1)::INTEGER AS statement_weekday,
       strftime(s_2, '%Y-%m') AS year_month
FROM train_statements
