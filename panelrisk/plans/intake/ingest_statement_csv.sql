SELECT line_id, column_name, customer_id, s_2,
       IF(is_text, NULL, number) AS number_value, IF(is_text, nullif(text, ''), NULL) AS text_value
FROM {valid_line_cells}
