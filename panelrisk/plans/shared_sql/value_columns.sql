-- The 188 value columns of a statement, numbered from 1 in table order.
SELECT column_name, (column_index - 3)::INTEGER AS place, column_index <= 180 AS is_measurement,
       data_type = 'VARCHAR' AS is_text
FROM duckdb_columns()
WHERE table_name = 'train_statements' AND column_index > 3
