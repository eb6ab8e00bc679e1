SELECT dataset, column_name, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, max(value) AS max_value
FROM {cells}
WHERE column_name NOT IN ('d_63', 'd_64')
GROUP BY ALL
