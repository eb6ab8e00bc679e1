WITH inputs AS (
    SELECT row_id, column_name AS unit, coalesce(value, 0) AS value FROM {cells} WHERE dataset = 'test' AND is_measurement
), layer_1 AS (
    SELECT row_id, to_unit AS unit, greatest(sum(weight * value), 0) AS value
    FROM (FROM inputs UNION ALL SELECT DISTINCT row_id, 'bias', 1 FROM inputs) JOIN network_weights ON layer = 1 AND from_unit = unit
    GROUP BY ALL
), layer_2 AS (
    SELECT row_id, to_unit AS unit, greatest(sum(weight * value), 0) AS value
    FROM (FROM layer_1 UNION ALL SELECT DISTINCT row_id, 'bias', 1 FROM inputs) JOIN network_weights ON layer = 2 AND from_unit = unit
    GROUP BY ALL
), layer_3 AS (
    SELECT row_id, to_unit AS unit, 1 / (1 + exp(-sum(weight * value))) AS value
    FROM (FROM layer_2 UNION ALL SELECT DISTINCT row_id, 'bias', 1 FROM inputs) JOIN network_weights ON layer = 3 AND from_unit = unit
    GROUP BY ALL
)
SELECT row_id, customer_id, s_2, value AS score, value > 0.5 AS at_risk
FROM test_statements JOIN layer_3 USING (row_id) WHERE unit = 'score'
