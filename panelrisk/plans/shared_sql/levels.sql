-- The present category values, with numbers written as whole numbers.
SELECT dataset, row_id, customer_id, column_name, coalesce(text, value::BIGINT::VARCHAR) AS level
FROM {cells}
WHERE NOT is_measurement AND level IS NOT NULL
