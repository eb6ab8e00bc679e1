-- Per customer and value column, the statistics of the present values.
SELECT dataset, customer_id, column_name, is_measurement,
       IF(is_measurement, avg(value), NULL) AS mean_value,
       IF(is_measurement, stddev_samp(value), NULL) AS std_value,
       IF(is_measurement, min(value), NULL) AS min_value,
       IF(is_measurement, max(value), NULL) AS max_value,
       arg_min(value, (s_2, row_id)) AS first_value,
       arg_max(value, (s_2, row_id)) AS last_value,
       arg_min(text, (s_2, row_id)) AS first_text,
       arg_max(text, (s_2, row_id)) AS last_text,
       IF(is_measurement, NULL, count(value) + count(text)) AS value_count,
       IF(is_measurement, NULL, count(DISTINCT value) + count(DISTINCT text)) AS distinct_count
FROM {cells}
GROUP BY dataset, customer_id, column_name, is_measurement
