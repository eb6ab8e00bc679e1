WITH filled AS (
    SELECT * REPLACE (IF(column_name IN ('d_63', 'd_64'), NULL, coalesce(value, -127)) AS value)
    FROM {cells} WHERE dataset = 'train'
), features AS (
    SELECT customer_id, column_name,
           IF(is_measurement, avg(value), NULL) AS mean_value, IF(is_measurement, stddev_samp(value), NULL) AS std_value,
           IF(is_measurement, min(value), NULL) AS min_value, IF(is_measurement, max(value), NULL) AS max_value,
           arg_max(value, (s_2, row_id)) AS last_value, arg_max(text, (s_2, row_id)) AS last_text,
           IF(is_measurement, NULL, count(value) + count(text)) AS value_count,
           IF(is_measurement, NULL, count(DISTINCT value) + count(DISTINCT text)) AS distinct_count
    FROM filled GROUP BY customer_id, column_name, is_measurement
), wanted AS (
    SELECT customer_id, unnest((SELECT list(column_name) FROM {value_columns})) AS column_name
    FROM (SELECT customer_id FROM train_statements UNION SELECT customer_id FROM train_labels)
)
SELECT * FROM wanted LEFT JOIN features USING (customer_id, column_name) LEFT JOIN train_labels USING (customer_id)
