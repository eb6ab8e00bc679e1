WITH differences AS (
    SELECT dataset, customer_id, column_name, s_2, row_id,
           value - lag(value) OVER (PARTITION BY dataset, customer_id, column_name ORDER BY s_2, row_id) AS value
    FROM {denoised_cells}
    WHERE is_measurement
), statistics AS (
    SELECT dataset, customer_id, column_name,
           round(avg(value), 6) AS mean_value,
           round(stddev_samp(value), 6) AS std_value,
           round(min(value), 6) AS min_value,
           round(max(value), 6) AS max_value,
           round(coalesce(sum(value), 0), 6) AS sum_value,
           round(arg_max(value, (s_2, row_id)), 6) AS last_value
    FROM differences
    GROUP BY dataset, customer_id, column_name
)
SELECT dataset, customer_id, column_name,
       (round((COLUMNS('_value$') - COLUMNS('_value$') % 0.01::DOUBLE) / 0.01::DOUBLE)
           - (COLUMNS('_value$') % 0.01::DOUBLE < 0)::INTEGER)::BIGINT
FROM statistics
