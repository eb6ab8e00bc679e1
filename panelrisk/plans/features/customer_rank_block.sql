SELECT dataset, customer_id, column_name, arg_max(percentile, (s_2, row_id)) AS rank_last
FROM (
    SELECT *, IF(value IS NULL, NULL, (rank() OVER ascending + count(value) OVER ascending) / 2 / count(value) OVER own) AS percentile
    FROM {denoised_cells}
    WHERE is_measurement
    WINDOW own AS (PARTITION BY dataset, customer_id, column_name), ascending AS (own ORDER BY value NULLS LAST)
)
GROUP BY ALL
