WITH blocks AS (
    SELECT * FROM {category_block}
    UNION ALL
    SELECT dataset, customer_id, prefix || column_name || unnest(['_mean', '_std', '_min', '_max', '_sum', '_last']),
           unnest([mean_value, std_value, min_value, max_value, sum_value, last_value])
    FROM (SELECT '' AS prefix, * FROM {numeric_block} UNION ALL SELECT 'diff_', * FROM {difference_block})
), features AS (
    SELECT dataset, feature, coalesce(feature_value, 0) AS value FROM blocks
), scaling AS (
    SELECT feature, avg(value) FILTER (dataset = 'train') AS centre, stddev_pop(value) FILTER (dataset = 'train') AS spread
    FROM features GROUP BY feature HAVING count(DISTINCT dataset) = 2
)
SELECT dataset, feature, centre, spread, count(*) AS customers, min(scaled) AS scaled_min, max(scaled) AS scaled_max,
       avg(abs(scaled)) AS scaled_abs_mean
FROM (SELECT *, (value - centre) / IF(spread = 0, 1, spread) AS scaled FROM features JOIN scaling USING (feature))
GROUP BY ALL
