WITH measured AS (
    SELECT * FROM {cells} WHERE is_measurement
), fills AS (
    SELECT column_name, coalesce(avg(value), 0) AS mean_fill, coalesce(median(value), 0) AS median_fill,
           coalesce(first(value ORDER BY copies DESC, value), 0) AS mode_fill
    FROM (SELECT *, count(value) OVER (PARTITION BY column_name, value) AS copies FROM measured WHERE dataset = 'train')
    GROUP BY column_name
)
SELECT dataset, column_name, mean_fill, median_fill, mode_fill, count(*) - count(value) AS filled_count,
       avg(coalesce(value, median_fill)) AS mean_after
FROM measured JOIN fills USING (column_name)
GROUP BY ALL
