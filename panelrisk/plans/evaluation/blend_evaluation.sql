WITH complete AS (
    SELECT * FROM {labelled_scores}
    QUALIFY count(*) OVER (PARTITION BY customer_id) = (SELECT count(DISTINCT model) FROM validation_scores)
), ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS average_rank
    FROM complete WINDOW ascending AS (PARTITION BY model ORDER BY oof_pred)
), scores AS (
    SELECT 'model:' || model AS candidate, customer_id, target, weight, oof_pred FROM complete
    UNION ALL SELECT 'mean', customer_id, target, weight, round(avg(oof_pred), 9) FROM complete GROUP BY ALL
    UNION ALL SELECT 'rank', customer_id, target, weight, sum(average_rank) FROM ranked GROUP BY ALL
), curves AS (
    SELECT *, sum(weight) OVER whole AS total_weight, nullif(sum(target) OVER whole, 0) AS total_positives,
           sum(weight) OVER riskiest AS cum_weight, sum(target) OVER riskiest AS cum_positives,
           sum(weight) OVER perfect AS perfect_weight, sum(target) OVER perfect AS perfect_positives
    FROM scores
    WINDOW whole AS (PARTITION BY candidate),
           riskiest AS (whole ORDER BY oof_pred DESC, customer_id DESC),
           perfect AS (whole ORDER BY target DESC, customer_id DESC)
), figures AS (
    SELECT candidate, count(*) AS customers, sum(target)::BIGINT AS positives,
           IF(count(DISTINCT target) = 2, sum(IF(cum_weight <= floor(0.04 * total_weight), target, 0)) / positives, NULL) AS capture_rate,
           IF(count(DISTINCT target) = 2,
              sum(weight * (cum_positives / total_positives - cum_weight / total_weight))
                  / sum(weight * (perfect_positives / total_positives - perfect_weight / total_weight)), NULL) AS gini,
           (gini + capture_rate) / 2 AS risk_score
    FROM curves GROUP BY candidate
)
SELECT candidate, coalesce(customers, 0) AS customers, capture_rate, gini, risk_score
FROM (SELECT 'model:' || model AS candidate FROM validation_scores UNION SELECT unnest(['mean', 'rank']))
LEFT JOIN figures USING (candidate)
