-- The denoised cells of each customer's last three and last six statements, by average date rank.
SELECT horizon, cells.*
FROM {denoised_cells} AS cells
JOIN (
    SELECT dataset, row_id, unnest([3, 6]) AS horizon,
           rank() OVER (PARTITION BY dataset, customer_id ORDER BY s_2 DESC)
               + (count(*) OVER (PARTITION BY dataset, customer_id, s_2) - 1) / 2 AS date_rank
    FROM {statements}
) USING (dataset, row_id)
WHERE date_rank <= horizon
