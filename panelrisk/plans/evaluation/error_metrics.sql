SELECT model, count(*) AS customers, avg((oof_pred - target) ^ 2) AS mse, sqrt(mse) AS rmse,
       avg(abs(oof_pred - target)) AS mae, 1 - mse / nullif(var_pop(target), 0) AS r2,
       avg(-ln(least(greatest(IF(target = 1, oof_pred, 1 - oof_pred), 1e-15), 1))) AS log_loss
FROM {labelled_scores}
GROUP BY model
