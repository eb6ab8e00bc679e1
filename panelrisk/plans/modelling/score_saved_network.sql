WITH inputs AS (
    SELECT customer_id, column_name AS unit, coalesce(value, 0) AS value FROM {latest_values} WHERE dataset = 'test'
), layer_1 AS (
    SELECT customer_id, to_unit AS unit, greatest(sum(weight * value), 0) AS value
    FROM (FROM inputs UNION ALL SELECT DISTINCT customer_id, 'bias', 1 FROM inputs) JOIN network_weights ON layer = 1 AND from_unit = unit
    GROUP BY ALL
), layer_2 AS (
    SELECT customer_id, to_unit AS unit, greatest(sum(weight * value), 0) AS value
    FROM (FROM layer_1 UNION ALL SELECT DISTINCT customer_id, 'bias', 1 FROM inputs) JOIN network_weights ON layer = 2 AND from_unit = unit
    GROUP BY ALL
), layer_3 AS (
    SELECT customer_id, to_unit AS unit, 1 / (1 + exp(-sum(weight * value))) AS value
    FROM (FROM layer_2 UNION ALL SELECT DISTINCT customer_id, 'bias', 1 FROM inputs) JOIN network_weights ON layer = 3 AND from_unit = unit
    GROUP BY ALL
)
SELECT customer_id, value AS score FROM layer_3 WHERE unit = 'score'
