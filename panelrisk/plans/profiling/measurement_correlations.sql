WITH measured AS (
    SELECT row_id, column_name, value FROM {cells} WHERE dataset = 'train' AND is_measurement
)
SELECT one.column_name AS left_column, other.column_name AS right_column, regr_count(one.value, other.value)::BIGINT AS pair_count,
       IF(min(one.value) FILTER (other.value IS NOT NULL) < max(one.value) FILTER (other.value IS NOT NULL)
              AND min(other.value) FILTER (one.value IS NOT NULL) < max(other.value) FILTER (one.value IS NOT NULL),
          round(corr(one.value, other.value), 6), NULL) AS correlation
FROM measured AS one JOIN measured AS other ON one.row_id = other.row_id AND one.column_name < other.column_name
GROUP BY left_column, right_column
