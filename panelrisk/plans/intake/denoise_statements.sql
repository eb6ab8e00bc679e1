SELECT dataset, row_id, customer_id, s_2,
       max(value) FILTER (column_name = 'b_30') AS b_30,
       max(value) FILTER (column_name = 'b_38') AS b_38,
       max(value) FILTER (column_name = 'd_114') AS d_114,
       max(value) FILTER (column_name = 'd_116') AS d_116,
       max(value) FILTER (column_name = 'd_117') AS d_117,
       max(value) FILTER (column_name = 'd_120') AS d_120,
       max(value) FILTER (column_name = 'd_126') AS d_126,
       max(value) FILTER (column_name = 'd_63')::INTEGER AS d_63,
       max(value) FILTER (column_name = 'd_64')::INTEGER AS d_64,
       max(value) FILTER (column_name = 'd_66') AS d_66,
       max(value) FILTER (column_name = 'd_68') AS d_68,
       count(value) FILTER (is_measurement)::INTEGER AS filled_measurements,
       coalesce(sum(value * place) FILTER (is_measurement AND value > 0), 0) AS positive_sum,
       coalesce(sum(value * place) FILTER (is_measurement AND value < 0), 0) AS negative_sum
FROM (
    SELECT * REPLACE (coalesce(code, floor(value * 100)::FLOAT)::DOUBLE AS value)
    FROM {cells} LEFT JOIN {text_codes} ON column_name = code_column AND text IS NOT DISTINCT FROM code_text
)
GROUP BY dataset, row_id, customer_id, s_2
