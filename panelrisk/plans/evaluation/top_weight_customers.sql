SELECT model, customer_id, oof_pred, target,
       (sum(weight) OVER (PARTITION BY model ORDER BY oof_pred DESC, customer_id DESC))::BIGINT AS cum_weight
FROM {labelled_scores}
QUALIFY cum_weight <= floor(0.04 * sum(weight) OVER (PARTITION BY model))
