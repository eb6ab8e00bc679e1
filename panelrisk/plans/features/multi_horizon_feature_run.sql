WITH features AS (
    SELECT dataset, 'cat' AS block, customer_id, [feature_value] AS figures FROM {category_block}
    UNION ALL SELECT dataset, 'num', customer_id, list_value(*COLUMNS('_value$')) FROM {numeric_block}
    UNION ALL SELECT dataset, 'diff', customer_id, list_value(*COLUMNS('_value$')) FROM {difference_block}
    UNION ALL SELECT dataset, 'rank', customer_id, [rank_last] FROM {customer_rank_block}
    UNION ALL SELECT dataset, 'ym_rank', customer_id, list_value(*COLUMNS('_value$')) FROM {month_rank_block}
    UNION ALL SELECT dataset, 'last3_cat', customer_id, [feature_value] FROM {recent_category_block}
    UNION ALL SELECT dataset, 'last3_diff', customer_id, list_value(*COLUMNS('_value$')) FROM {recent_difference_block}
    UNION ALL SELECT dataset, 'last' || horizon || '_num', customer_id, list_value(*COLUMNS('_value$')) FROM {recent_numeric_blocks}
)
SELECT dataset, block, customer_id, count(figure)::INTEGER AS filled_features, coalesce(sum(abs(figure)), 0) AS absolute_sum
FROM (SELECT dataset, block, customer_id, unnest(figures) AS figure FROM features)
GROUP BY ALL
