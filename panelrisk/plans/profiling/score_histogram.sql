WITH present AS (
    SELECT model, prediction FROM model_predictions WHERE NOT isnan(prediction)
), ranges AS (
    SELECT model, min(prediction) - IF(count(DISTINCT prediction) = 1, 0.5, 0) AS low,
           max(prediction) + IF(count(DISTINCT prediction) = 1, 0.5, 0) AS high
    FROM present GROUP BY model
), placed AS (
    SELECT model, least(floor((prediction - low) / (high - low) * 100), 99) AS bin, prediction FROM present JOIN ranges USING (model)
)
SELECT model, bin::INTEGER AS bin, low, high, count(prediction) AS prediction_count
FROM (SELECT *, unnest(range(100)) AS bin FROM ranges) LEFT JOIN placed USING (model, bin)
GROUP BY ALL
