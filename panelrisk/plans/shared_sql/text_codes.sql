-- The integer codes of the two text categories.
SELECT * FROM (VALUES
    ('d_63', 'CR', 0), ('d_63', 'XZ', 1), ('d_63', 'XM', 2), ('d_63', 'CO', 3), ('d_63', 'CL', 4), ('d_63', 'XL', 5),
    ('d_64', NULL, -1), ('d_64', 'O', 0), ('d_64', '-1', 1), ('d_64', 'R', 2), ('d_64', 'U', 3)
) AS codes (code_column, code_text, code)
