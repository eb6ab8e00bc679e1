SELECT customer_id, target, row_number() OVER (ORDER BY customer_id) AS position,
       IF(position <= floor(0.7::DOUBLE * count(*) OVER ()), 'train', 'test') AS side
FROM train_labels
WHERE target IN (0, 1)
