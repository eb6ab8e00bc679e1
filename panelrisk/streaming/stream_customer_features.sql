SELECT customer_id, column_name, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, max(value) AS max_value,
       arg_min(value, (s_2, row_id)) AS first_value, arg_max(value, (s_2, row_id)) AS last_value
FROM {cells}
WHERE dataset = 'train' AND is_measurement
GROUP BY ALL
