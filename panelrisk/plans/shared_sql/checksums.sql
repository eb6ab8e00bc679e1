-- Per statement, the count and the position-weighted sums of the present measurements.
SELECT dataset, row_id, count(value)::INTEGER AS filled_measurements,
       coalesce(sum(value * place) FILTER (value > 0), 0) AS positive_sum,
       coalesce(sum(value * place) FILTER (value < 0), 0) AS negative_sum
FROM {cells}
WHERE is_measurement
GROUP BY ALL
