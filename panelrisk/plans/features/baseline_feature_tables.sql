SELECT dataset, customer_id, column_name, mean_value, std_value, min_value, max_value, last_value, last_text,
       value_count, distinct_count, IF(dataset = 'train', target, NULL) AS target
FROM {history_statistics} LEFT JOIN train_labels USING (customer_id)
