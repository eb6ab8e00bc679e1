-- Cells with text as its code and numbers floored to hundredths. Gaps in payment and spend columns are 0.
SELECT dataset, row_id, customer_id, s_2, column_name, is_measurement,
       coalesce(code, floor(value * 100), IF(column_name SIMILAR TO '[ps]_.*', 0, NULL)) AS value
FROM {cells} LEFT JOIN {text_codes} ON column_name = code_column AND text IS NOT DISTINCT FROM code_text
