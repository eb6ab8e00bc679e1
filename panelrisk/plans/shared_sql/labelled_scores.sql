-- The present out-of-fold scores, each once, of the customers with a known outcome.
SELECT DISTINCT customer_id, model, fold, oof_pred, target, IF(target = 0, 20, 1) AS weight
FROM validation_scores JOIN train_labels USING (customer_id)
WHERE NOT isnan(oof_pred) AND target IN (0, 1)
