SELECT row_id, customer_id, s_2, column_name, value AS denoised_value,
       (rank() OVER (own ORDER BY value) + count(*) OVER (own ORDER BY value)) / 2 / count(*) OVER own AS own_percentile,
       (rank() OVER (cohort ORDER BY value) + count(*) OVER (cohort ORDER BY value)) / 2 / count(*) OVER cohort
           AS month_percentile
FROM {denoised_cells}
WHERE dataset = 'train' AND is_measurement AND value IS NOT NULL
WINDOW own AS (PARTITION BY customer_id, column_name), cohort AS (PARTITION BY date_trunc('month', s_2), column_name)
