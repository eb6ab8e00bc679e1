WITH risks AS (
    SELECT customer_id, round(avg(least(greatest(score, 0), 1)), 12) AS risk, count(*) AS model_count,
           count(*) FILTER (score > 0.5) AS default_votes
    FROM {model_scores} GROUP BY customer_id
), listed AS (
    SELECT customer_id, row_number() OVER (ORDER BY risk DESC, customer_id DESC) AS position, risk, model_count, default_votes
    FROM risks QUALIFY position <= ceil(count(*) OVER () / 25)
), trends AS (
    SELECT customer_id, max(s_2) AS last_statement, arg_max(IF(isnan(p_2), NULL, p_2), (s_2, row_id)) AS p_2_last,
           p_2_last - arg_min(IF(isnan(p_2), NULL, p_2), (s_2, row_id)) AS p_2_change
    FROM test_statements GROUP BY customer_id
)
SELECT * FROM listed LEFT JOIN trends USING (customer_id)
