SELECT line_id, column_name, customer_id, s_2, IF(is_text, code, floor(number * 100)::FLOAT)::DOUBLE AS denoised_value
FROM {valid_line_cells} LEFT JOIN {text_codes} ON column_name = code_column AND nullif(text, '') IS NOT DISTINCT FROM code_text
QUALIFY count(code) OVER (PARTITION BY line_id) = 2
