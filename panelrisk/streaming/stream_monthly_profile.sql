SELECT strftime(s_2, '%Y-%m') AS year_month, column_name, count(*) AS statements, count(*) - count(value) AS missing_count,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM {cells}
WHERE dataset = 'test' AND is_measurement
GROUP BY ALL
