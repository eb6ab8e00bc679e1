WITH codes AS (
    SELECT * FROM {denoised_cells} WHERE NOT is_measurement
), indicators AS (
    SELECT dataset, customer_id, s_2, row_id, 'onehot_' || column_name || '_' || level::BIGINT AS name,
           (value IS NOT DISTINCT FROM level)::INTEGER::DOUBLE AS is_set
    FROM codes
    JOIN (SELECT DISTINCT dataset, column_name, value AS level FROM codes WHERE value IS NOT NULL) USING (dataset, column_name)
), features AS (
    SELECT dataset, customer_id, name, unnest(['mean', 'std', 'sum', 'last']) AS statistic,
           unnest([avg(is_set), stddev_samp(is_set), sum(is_set), arg_max(is_set, (s_2, row_id))]) AS feature_value
    FROM indicators GROUP BY dataset, customer_id, name
    UNION ALL
    SELECT dataset, customer_id, column_name, 'nunique', count(DISTINCT value) FROM codes GROUP BY ALL
    UNION ALL
    SELECT dataset, customer_id, column_name, 'last', arg_max(value, (s_2, row_id)) FROM codes GROUP BY ALL
    UNION ALL
    SELECT dataset, customer_id, 's_2', 'count', count(DISTINCT row_id) FROM codes GROUP BY ALL
)
SELECT dataset, customer_id, name || '_' || statistic AS feature, feature_value FROM features
