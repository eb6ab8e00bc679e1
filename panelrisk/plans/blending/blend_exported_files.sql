WITH lines AS {strip_index_column}, scores AS (
    SELECT customer_id, file_name, min(prediction) AS score
    FROM lines
    WHERE customer_id IN (SELECT customer_id FROM submission_template)
    GROUP BY ALL
    HAVING count(DISTINCT prediction) = 1
), ranked AS (
    SELECT customer_id, score, (rank() OVER ascending + count(*) OVER ascending) / 2 / count(*) OVER own AS percentile
    FROM scores
    WINDOW own AS (PARTITION BY file_name), ascending AS (own ORDER BY score)
), blends AS (
    SELECT customer_id, avg(score) AS mean_blend, avg(percentile) AS rank_blend
    FROM ranked
    GROUP BY customer_id
    HAVING count(*) = (SELECT count(DISTINCT file_name) FROM lines)
)
SELECT customer_id, mean_blend, rank_blend
FROM submission_template LEFT JOIN blends USING (customer_id)
