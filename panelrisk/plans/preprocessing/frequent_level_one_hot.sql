WITH kept AS {frequent_levels}
SELECT dataset, row_id, cells.column_name, slot::INTEGER AS slot, (SELECT count(*) FROM kept)::INTEGER AS slot_count
FROM {cells} AS cells
JOIN kept ON kept.column_name = cells.column_name
    AND kept.value IS NOT DISTINCT FROM cells.value AND kept.text IS NOT DISTINCT FROM cells.text
