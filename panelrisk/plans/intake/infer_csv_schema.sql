WITH kinds AS (
    SELECT field_no, CASE WHEN text = '' THEN 'empty'
                          WHEN regexp_full_match(text, '[+-]?[0-9]{1,18}') THEN 'integer'
                          WHEN text = 'NaN' OR is_decimal THEN 'decimal'
                          WHEN date IS NOT NULL THEN 'date'
                          ELSE 'other' END AS kind
    FROM {line_fields}
)
SELECT field_no::INTEGER AS field_no, count(*) FILTER (kind = 'empty') AS empty_count,
       count(*) FILTER (kind = 'integer') AS integer_count, count(*) FILTER (kind = 'decimal') AS decimal_count,
       count(*) FILTER (kind = 'date') AS date_count, count(*) FILTER (kind = 'other') AS other_count,
       CASE list_sort(list(DISTINCT kind) FILTER (kind <> 'empty'))
            WHEN ['integer'] THEN 'bigint' WHEN ['decimal'] THEN 'double' WHEN ['decimal', 'integer'] THEN 'double'
            WHEN ['date'] THEN 'date' ELSE 'string' END AS inferred_type
FROM range(1, 191) AS numbers (field_no) LEFT JOIN kinds USING (field_no)
GROUP BY field_no
