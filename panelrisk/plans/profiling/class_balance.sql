SELECT coalesce(target::VARCHAR, 'missing') AS label, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share,
       sum(IF(target = 0, 20, 1)) / sum(sum(IF(target = 0, 20, 1))) OVER () AS population_share
FROM train_labels
GROUP BY target
