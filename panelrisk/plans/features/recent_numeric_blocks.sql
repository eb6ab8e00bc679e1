WITH statistics AS (
    SELECT dataset, horizon, customer_id, column_name,
           round(avg(value), 6) AS mean_value,
           round(stddev_samp(value), 6) AS std_value,
           round(min(value), 6) AS min_value,
           round(max(value), 6) AS max_value,
           round(coalesce(sum(value), 0), 6) AS sum_value
    FROM {recent_cells}
    WHERE is_measurement
    GROUP BY dataset, horizon, customer_id, column_name
)
SELECT dataset, horizon, customer_id, column_name,
       (round((COLUMNS('_value$') - COLUMNS('_value$') % 0.01::DOUBLE) / 0.01::DOUBLE)
           - (COLUMNS('_value$') % 0.01::DOUBLE < 0)::INTEGER)::BIGINT
FROM statistics
