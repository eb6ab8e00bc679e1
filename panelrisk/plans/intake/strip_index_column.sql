WITH indexed AS (
    SELECT file_name FROM submission_lines WHERE line_no = 1 AND (line_text LIKE ',%' OR line_text LIKE 'Unnamed: 0,%')
), lines AS (
    SELECT file_name, line_no, string_split(line_text, ',')[IF(file_name IN (FROM indexed), 2, 1):] AS fields
    FROM submission_lines WHERE line_no <> 1
)
SELECT file_name, line_no, fields[1] AS customer_id,
       IF(regexp_full_match(fields[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), try_cast(fields[2] AS DOUBLE), NULL) AS prediction
FROM lines
WHERE len(fields) = 2 AND fields[1] <> '' AND (fields[2] IN ('', 'NaN') OR isfinite(prediction))
