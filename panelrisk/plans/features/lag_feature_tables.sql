SELECT dataset, customer_id, column_name, first_value, mean_value, std_value, min_value, max_value, last_value,
       IF(is_measurement, last_value - first_value, NULL) AS lag_sub,
       CASE WHEN NOT is_measurement THEN NULL
            WHEN first_value <> 0 THEN last_value / first_value
            WHEN last_value <> 0 THEN sign(last_value) * 'Infinity'::DOUBLE END AS lag_div,
       first_text, last_text, value_count, distinct_count, IF(dataset = 'train', target, NULL) AS target
FROM {history_statistics} LEFT JOIN train_labels USING (customer_id)
WHERE dataset = 'test' OR train_labels.customer_id IS NOT NULL
