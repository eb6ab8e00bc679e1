SELECT customer_id, IF(count(score) = (SELECT count(DISTINCT model) FROM model_predictions), avg(score), NULL) AS prediction
FROM submission_template LEFT JOIN {model_scores} USING (customer_id)
GROUP BY customer_id
