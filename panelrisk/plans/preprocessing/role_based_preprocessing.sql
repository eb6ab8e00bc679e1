WITH statistics AS (
    SELECT * FROM {history_statistics} WHERE dataset = 'train'
), numeric AS (
    SELECT customer_id, column_name || unnest(['_mean', '_std', '_min', '_max', '_last']) AS feature,
           unnest([mean_value, std_value, min_value, max_value, last_value]) AS value
    FROM statistics WHERE is_measurement
), imputed AS (
    SELECT customer_id, feature, coalesce(value, median(value) OVER (PARTITION BY feature), 0) AS value FROM numeric
), categorical AS (
    SELECT customer_id, column_name || unnest(['_count', '_nunique', '_last']) AS feature,
           unnest([value_count, distinct_count, last_value]) AS value, unnest([NULL, NULL, last_text]) AS text
    FROM statistics WHERE NOT is_measurement
), kept AS (
    SELECT feature, value, text, row_number() OVER (PARTITION BY feature ORDER BY value, text) - 1 AS code
    FROM (
        SELECT feature, value, text FROM categorical WHERE value IS NOT NULL OR text IS NOT NULL
        GROUP BY feature, value, text
        HAVING count(*) >= greatest(10, (SELECT count(DISTINCT customer_id) FROM train_statements) / 1000)
        QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value, text) <= 100
    )
)
SELECT customer_id, feature,
       IF(stddev_pop(value) OVER whole < 1e-9, 0, round((value - avg(value) OVER whole) / stddev_pop(value) OVER whole, 6)) AS feature_value
FROM imputed WINDOW whole AS (PARTITION BY feature)
UNION ALL
SELECT customer_id, own.feature, coalesce(code, (SELECT count(*) FROM kept AS counted WHERE counted.feature = own.feature))
FROM categorical AS own
LEFT JOIN kept ON kept.feature = own.feature AND kept.value IS NOT DISTINCT FROM own.value AND kept.text IS NOT DISTINCT FROM own.text
