WITH ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 / count(*) OVER own AS percentile
    FROM (SELECT customer_id, model, least(greatest(score, 0), 1) AS score FROM {model_scores})
    WINDOW own AS (PARTITION BY model), ascending AS (own ORDER BY score)
)
SELECT listed.customer_id, (one.score + two.score) / 2 AS mean_blend, (one.percentile + two.percentile) / 2 AS rank_blend,
       0.67 * one.score + 0.33 * two.score AS weighted_blend
FROM submission_template AS listed
LEFT JOIN ranked AS one ON one.customer_id = listed.customer_id AND one.model = 'half_1'
LEFT JOIN ranked AS two ON two.customer_id = listed.customer_id AND two.model = 'half_2'
