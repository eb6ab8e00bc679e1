SELECT row_id, customer_id, s_2, coalesce(IF(isnan(COLUMNS('^(p_.*|s_[^2].*|s_2.+)$')), NULL, COLUMNS('^(p_.*|s_[^2].*|s_2.+)$')), 0)
FROM test_statements SEMI JOIN submission_template USING (customer_id)
