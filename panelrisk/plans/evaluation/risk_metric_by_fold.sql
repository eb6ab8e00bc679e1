WITH scores AS (
    SELECT *, unnest([fold::VARCHAR, 'all']) AS fold_label FROM {labelled_scores}
), curves AS (
    SELECT *, sum(weight) OVER whole AS total_weight, nullif(sum(target) OVER whole, 0) AS total_positives,
           sum(weight) OVER riskiest AS cum_weight, sum(target) OVER riskiest AS cum_positives,
           sum(weight) OVER perfect AS perfect_weight, sum(target) OVER perfect AS perfect_positives
    FROM scores
    WINDOW whole AS (PARTITION BY model, fold_label),
           riskiest AS (whole ORDER BY oof_pred DESC, customer_id DESC),
           perfect AS (whole ORDER BY target DESC, customer_id DESC)
), figures AS (
    SELECT model, fold_label, count(*) AS customers, sum(target)::BIGINT AS positives,
           IF(count(DISTINCT target) = 2, sum(IF(cum_weight <= floor(0.04 * total_weight), target, 0)) / positives, NULL) AS capture_rate,
           IF(count(DISTINCT target) = 2,
              sum(weight * (cum_positives / total_positives - cum_weight / total_weight))
                  / sum(weight * (perfect_positives / total_positives - perfect_weight / total_weight)), NULL) AS gini,
           (gini + capture_rate) / 2 AS risk_score
    FROM curves GROUP BY model, fold_label
)
SELECT * FROM figures
