WITH kept AS {frequent_levels},
coded AS (
    SELECT dataset, row_id, cells.column_name,
           coalesce(code, (SELECT count(*) FROM kept AS counted WHERE counted.column_name = cells.column_name))::INTEGER AS code
    FROM {cells} AS cells
    LEFT JOIN kept ON kept.column_name = cells.column_name
        AND kept.value IS NOT DISTINCT FROM cells.value AND kept.text IS NOT DISTINCT FROM cells.text
    WHERE NOT is_measurement
)
SELECT * FROM coded PIVOT (
    max(code) FOR column_name IN ('b_30', 'b_38', 'd_114', 'd_116', 'd_117', 'd_120', 'd_126', 'd_63', 'd_64', 'd_66', 'd_68'))
