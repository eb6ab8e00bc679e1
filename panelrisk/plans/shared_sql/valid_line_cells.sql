-- One row per value column of every statement line whose key, date and numbers are all sound.
SELECT line_id, column_name, is_text, number, text,
       max(IF(field_no = 1, text, NULL)) OVER line AS customer_id, max(IF(field_no = 2, date, NULL)) OVER line AS s_2
FROM {line_fields} LEFT JOIN {value_columns} ON place = field_no - 2
WINDOW line AS (PARTITION BY line_id)
QUALIFY field_no > 2 AND customer_id <> '' AND s_2 IS NOT NULL
    AND bool_and(field_no <= 2 OR is_text OR text IN ('', 'NaN') OR number IS NOT NULL) OVER line
