WITH affected AS (
    SELECT customer_id FROM {merged_statements} WHERE merge_action <> 'kept'
    UNION
    SELECT customer_id FROM train_statements SEMI JOIN statement_updates USING (row_id)
)
SELECT customer_id, column_name, customer_id IN (SELECT customer_id FROM affected) AS is_affected,
       avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value, max(value) AS max_value,
       arg_max(value, (s_2, row_id)) AS last_value
FROM {merged_cells}
GROUP BY customer_id, column_name
