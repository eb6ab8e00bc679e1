SELECT column_name, level,
       count(*) FILTER (dataset = 'train') AS train_count, count(*) FILTER (dataset = 'test') AS test_count,
       count(DISTINCT customer_id) FILTER (dataset = 'train') AS train_customers,
       count(DISTINCT customer_id) FILTER (dataset = 'test') AS test_customers,
       count(DISTINCT dataset) = 2 AS is_shared
FROM {levels}
GROUP BY column_name, level
