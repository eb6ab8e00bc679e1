WITH counts AS (
    SELECT row_id, customer_id, count(*)::INTEGER AS present_count,
           count(*) FILTER (column_name IN ('p_2', 'p_3', 'p_4')) AS payments,
           count(*) FILTER (column_name IN ('d_64', 'd_66')) AS flags
    FROM {cells}
    WHERE dataset = 'train' AND (value IS NOT NULL OR text IS NOT NULL)
    GROUP BY ALL
)
SELECT 'any' AS drop_rule, row_id, customer_id, present_count FROM counts WHERE payments = 3
UNION ALL SELECT 'all', row_id, customer_id, present_count FROM counts WHERE flags > 0
UNION ALL SELECT 'threshold', row_id, customer_id, present_count FROM counts WHERE present_count >= 153
