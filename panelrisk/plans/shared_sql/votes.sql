-- Per template customer, the models' votes and the consensus label; -127 is an abstention.
SELECT *, CASE WHEN default_pct > 0.9 THEN 1 WHEN default_pct < 0.1 THEN 0 ELSE -127 END AS target
FROM (
    SELECT customer_id, count(score) AS scored_models, count(*) FILTER (score > 0.5) AS default_count,
           default_count / greatest((SELECT count(DISTINCT model) FROM model_predictions), 1) AS default_pct
    FROM submission_template LEFT JOIN {model_scores} USING (customer_id)
    GROUP BY customer_id
)
