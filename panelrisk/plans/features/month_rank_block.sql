WITH percentiles AS (
    SELECT dataset, customer_id, column_name, s_2, row_id,
           IF(value IS NULL, NULL, (rank() OVER ascending + count(value) OVER ascending) / 2 / count(value) OVER cohort) AS value
    FROM {denoised_cells}
    WHERE is_measurement
    WINDOW cohort AS (PARTITION BY dataset, column_name, date_trunc('month', s_2)),
           ascending AS (cohort ORDER BY value NULLS LAST)
), statistics AS (
    SELECT dataset, customer_id, column_name,
           round(avg(value), 6) AS mean_value,
           round(stddev_samp(value), 6) AS std_value,
           round(min(value), 6) AS min_value,
           round(max(value), 6) AS max_value,
           round(coalesce(sum(value), 0), 6) AS sum_value,
           round(arg_max(value, (s_2, row_id)), 6) AS last_value
    FROM percentiles
    GROUP BY dataset, customer_id, column_name
)
SELECT dataset, customer_id, column_name,
       (round((COLUMNS('_value$') - COLUMNS('_value$') % 0.01::DOUBLE) / 0.01::DOUBLE)
           - (COLUMNS('_value$') % 0.01::DOUBLE < 0)::INTEGER)::BIGINT
FROM statistics
