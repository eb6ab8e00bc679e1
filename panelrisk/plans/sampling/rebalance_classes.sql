SELECT customer_id, target, count(*) OVER (PARTITION BY target) AS class_size,
       count(*) OVER () / (class_size * count(DISTINCT target) OVER ()) AS weight
FROM train_labels
WHERE target IN (0, 1)
