SELECT row_id, customer_id, s_2, column_name,
       value - lag(value) OVER (PARTITION BY customer_id, column_name ORDER BY s_2, row_id) AS difference
FROM {denoised_cells}
WHERE dataset = 'train' AND is_measurement
QUALIFY difference IS NOT NULL
