-- The measurements of the merged statements, one row each, with NaN as null.
SELECT row_id, customer_id, s_2, column_name, place, IF(isnan(raw), NULL, raw) AS value
FROM {merged_statements} UNPIVOT INCLUDE NULLS (
    raw FOR column_name IN (COLUMNS(* EXCLUDE (merge_action, row_id, customer_id, s_2, d_63, d_64))))
JOIN {value_columns} USING (column_name)
WHERE is_measurement
