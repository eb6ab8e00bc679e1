WITH shares AS (
    SELECT *, count(train) OVER at_most / nullif(count(train) OVER whole, 0) - count(test) OVER at_most / nullif(count(test) OVER whole, 0) AS gap
    FROM (SELECT *, IF(dataset = 'train', value, NULL) AS train, IF(dataset = 'test', value, NULL) AS test FROM {cells})
    WHERE is_measurement
    WINDOW whole AS (PARTITION BY column_name), at_most AS (whole ORDER BY value)
)
SELECT column_name,
       avg((value IS NULL)::INTEGER) FILTER (dataset = 'train') AS train_missing_share,
       avg((value IS NULL)::INTEGER) FILTER (dataset = 'test') AS test_missing_share,
       avg(train) AS train_mean, avg(test) AS test_mean, max(abs(gap)) AS max_gap
FROM shares
GROUP BY column_name
