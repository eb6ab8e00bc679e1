SELECT model, customer_id, row_number() OVER riskiest AS position,
       (sum(weight) OVER riskiest)::BIGINT AS cum_weight, (sum(target) OVER riskiest)::BIGINT AS cum_positives,
       cum_weight / sum(weight) OVER whole AS weight_share, cum_positives / nullif(sum(target) OVER whole, 0) AS positive_share
FROM {labelled_scores}
WINDOW whole AS (PARTITION BY model), riskiest AS (whole ORDER BY oof_pred DESC, customer_id DESC)
