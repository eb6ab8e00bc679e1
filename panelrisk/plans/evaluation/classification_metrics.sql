SELECT *, (tp + tn) / (tp + fp + tn + fn) AS accuracy,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS balanced_accuracy,
       tp / nullif(tp + fp, 0) AS precision_score, tp / nullif(tp + fn, 0) AS recall_score,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
       (tp * tn - fp * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0) AS mcc
FROM (
    SELECT model, count(*) FILTER (oof_pred > 0.5 AND target = 1) AS tp, count(*) FILTER (oof_pred > 0.5 AND target = 0) AS fp,
           count(*) FILTER (oof_pred <= 0.5 AND target = 0) AS tn, count(*) FILTER (oof_pred <= 0.5 AND target = 1) AS fn
    FROM {labelled_scores} GROUP BY model
)
