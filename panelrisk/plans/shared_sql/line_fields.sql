-- One row per field of every statement line that has 190 of them, with what the field can be read as.
SELECT line_id, field_no, text, regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_decimal,
       IF(is_decimal AND isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL) AS number,
       IF(regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), try_cast(text AS DATE), NULL) AS date
FROM (
    SELECT line_id, unnest(fields) AS text, generate_subscripts(fields, 1) AS field_no
    FROM (SELECT line_id, string_split(line_text, ',') AS fields FROM statement_lines WHERE line_no <> 1)
    WHERE len(fields) = 190
)
