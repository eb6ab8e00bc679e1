-- The train levels that are kept, with their code within the category and their slot among all.
SELECT column_name, value, text,
       row_number() OVER (PARTITION BY column_name ORDER BY value, text) - 1 AS code,
       row_number() OVER (ORDER BY place, value, text) - 1 AS slot
FROM (
    SELECT column_name, place, value, text
    FROM {cells}
    WHERE dataset = 'train' AND NOT is_measurement AND (value IS NOT NULL OR text IS NOT NULL)
    GROUP BY column_name, place, value, text
    HAVING count(*) >= greatest(10, (SELECT count(*) FROM train_statements) / 1000)
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value, text) <= 100
)
