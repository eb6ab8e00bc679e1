SELECT row_number() OVER (ORDER BY customer_id, s_2, row_id)::INTEGER AS position, row_id, customer_id, s_2,
       IF(isnan(COLUMNS('^p_')), NULL, COLUMNS('^p_'))
FROM train_statements
ORDER BY position
LIMIT 20
