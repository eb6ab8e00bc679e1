-- The train statements after the newest update of each has been applied.
WITH winners AS (
    SELECT * EXCLUDE (update_id, issued_at) FROM statement_updates
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY issued_at DESC, update_id DESC) = 1
)
SELECT 'kept' AS merge_action, * FROM train_statements ANTI JOIN winners USING (row_id)
UNION ALL BY NAME
SELECT IF(row_id IN (SELECT row_id FROM train_statements), 'updated', 'inserted') AS merge_action, * FROM winners
