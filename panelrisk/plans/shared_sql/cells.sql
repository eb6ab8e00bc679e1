-- One row per statement and value column. A number is in value, with NaN as null, and text is in text.
SELECT dataset, row_id, customer_id, s_2, column_name, place, is_measurement, value, text
FROM (
    SELECT dataset, row_id, customer_id, s_2, column_name, IF(isnan(raw), NULL, raw) AS value, NULL::VARCHAR AS text
    FROM {statements} UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (COLUMNS(* EXCLUDE (dataset, row_id, customer_id, s_2, d_63, d_64))))
    UNION ALL
    SELECT dataset, row_id, customer_id, s_2, column_name, NULL, text
    FROM {statements} UNPIVOT INCLUDE NULLS (text FOR column_name IN (d_63, d_64))
) JOIN {value_columns} USING (column_name)
