SELECT row_id, merge_action, customer_id, s_2,
       IF(isnan(b_30), NULL, b_30) AS b_30, IF(isnan(b_38), NULL, b_38) AS b_38, IF(isnan(d_114), NULL, d_114) AS d_114,
       IF(isnan(d_116), NULL, d_116) AS d_116, IF(isnan(d_117), NULL, d_117) AS d_117, IF(isnan(d_120), NULL, d_120) AS d_120,
       IF(isnan(d_126), NULL, d_126) AS d_126, d_63, d_64,
       IF(isnan(d_66), NULL, d_66) AS d_66, IF(isnan(d_68), NULL, d_68) AS d_68,
       filled_measurements, positive_sum, negative_sum
FROM {merged_statements} JOIN (
    SELECT row_id, count(value)::INTEGER AS filled_measurements,
           coalesce(sum(value * place) FILTER (value > 0), 0) AS positive_sum,
           coalesce(sum(value * place) FILTER (value < 0), 0) AS negative_sum
    FROM {merged_cells} GROUP BY ALL
) USING (row_id)
