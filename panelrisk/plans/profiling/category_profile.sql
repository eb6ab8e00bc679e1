SELECT dataset, column_name, coalesce(sum(holders), 0)::BIGINT AS value_count, count(level) AS distinct_count,
       first(level ORDER BY holders DESC, level) AS top_level, coalesce(max(holders), 0) AS top_count
FROM (SELECT unnest(['train', 'test']) AS dataset, column_name FROM {value_columns} WHERE NOT is_measurement)
LEFT JOIN (SELECT dataset, column_name, level, count(*) AS holders FROM {levels} GROUP BY ALL) USING (dataset, column_name)
GROUP BY dataset, column_name
