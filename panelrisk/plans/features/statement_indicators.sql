WITH coded AS (
    SELECT dataset, row_id, customer_id, s_2, 'onehot_' || column_name || '_' || value::BIGINT AS feature
    FROM {denoised_cells}
    WHERE NOT is_measurement AND value IS NOT NULL
)
SELECT * FROM coded WHERE feature IN (SELECT feature FROM coded WHERE dataset = 'train')
