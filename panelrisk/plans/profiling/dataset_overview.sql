SELECT dataset, count(row_id) AS statements, (SELECT count(*) + 3 FROM {value_columns})::INTEGER AS column_count,
       count(DISTINCT customer_id) AS customers, min(s_2) AS first_date, max(s_2) AS last_date,
       count(DISTINCT date_trunc('month', s_2)) AS month_count, min(length) AS shortest_history, max(length) AS longest_history
FROM (VALUES ('train'), ('test')) AS datasets (dataset)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY dataset, customer_id) AS length FROM {statements}) USING (dataset)
GROUP BY dataset
