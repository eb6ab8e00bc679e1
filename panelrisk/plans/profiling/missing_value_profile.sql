WITH texts AS (
    SELECT dataset || '_statements' AS table_name, column_name, text
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {statements}) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE dataset)))
    UNION ALL
    SELECT 'train_labels', column_name, text
    FROM (SELECT COLUMNS(*)::VARCHAR FROM train_labels) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(*) FILTER (data_type = 'DOUBLE' AND text LIKE '%nan') AS nan_count,
       (null_count + nan_count) / row_count AS missing_share
FROM texts JOIN duckdb_columns() USING (table_name, column_name)
GROUP BY table_name, column_name
