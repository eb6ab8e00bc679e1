WITH ranked AS (
    SELECT customer_id, (rank() OVER ascending + count(*) OVER ascending) / 2 / count(*) OVER own AS percentile
    FROM {model_scores}
    WINDOW own AS (PARTITION BY model), ascending AS (own ORDER BY score)
)
SELECT customer_id, IF(count(percentile) = (SELECT count(DISTINCT model) FROM model_predictions), avg(percentile), NULL) AS prediction
FROM submission_template LEFT JOIN ranked USING (customer_id)
GROUP BY customer_id
