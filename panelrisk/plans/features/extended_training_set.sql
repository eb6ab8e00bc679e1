WITH totals AS (
    SELECT dataset, customer_id, sum(list_count(figures) + (last_text IS NOT NULL)::INTEGER)::INTEGER AS filled_features,
           sum(list_sum(list_transform(figures, lambda figure: abs(figure)))) AS absolute_sum
    FROM (
        SELECT *, [mean_value, std_value, min_value, max_value, last_value, value_count, distinct_count] AS figures
        FROM {history_statistics}
    )
    GROUP BY ALL
)
SELECT dataset, customer_id, target, filled_features, absolute_sum
FROM totals LEFT JOIN train_labels USING (customer_id) WHERE dataset = 'train'
UNION ALL
SELECT dataset, customer_id, target, filled_features, absolute_sum
FROM totals JOIN {votes} USING (customer_id) WHERE dataset = 'test' AND target <> -127
