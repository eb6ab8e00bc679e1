-- Each customer's latest present value of every measurement.
SELECT dataset, customer_id, column_name, arg_max(value, (s_2, row_id)) AS value
FROM {cells}
WHERE is_measurement
GROUP BY ALL
