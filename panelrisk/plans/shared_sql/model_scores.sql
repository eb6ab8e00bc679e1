-- A model's score for a customer is its one distinct present prediction.
SELECT customer_id, model, min(prediction) AS score
FROM model_predictions
WHERE NOT isnan(prediction) AND customer_id IN (SELECT customer_id FROM submission_template)
GROUP BY ALL
HAVING count(DISTINCT prediction) = 1
