WITH per_customer AS (
    SELECT model, customer_id, count(*) AS listings, count(*) FILTER (prediction IS NULL OR isnan(prediction)) AS missing,
           count(*) FILTER (NOT isnan(prediction) AND prediction NOT BETWEEN 0 AND 1) AS out_of_range,
           count(DISTINCT prediction) FILTER (NOT isnan(prediction)) AS opinions,
           customer_id IN (SELECT customer_id FROM submission_template) AS is_listed
    FROM model_predictions GROUP BY model, customer_id
), counts AS (
    SELECT model, sum(listings)::BIGINT AS row_count,
           sum(IF(customer_id IS NULL, listings, 0))::BIGINT AS null_key_rows,
           sum(missing)::BIGINT AS missing_rows, sum(out_of_range)::BIGINT AS out_of_range_rows,
           count(customer_id) FILTER (listings > 1) AS repeated_customers,
           count(customer_id) FILTER (opinions > 1) AS conflicting_customers,
           count(customer_id) FILTER (NOT is_listed) AS unknown_customers,
           (SELECT count(*) FROM submission_template) - count(customer_id) FILTER (is_listed) AS absent_customers
    FROM per_customer GROUP BY model
)
SELECT *, null_key_rows + missing_rows + out_of_range_rows + repeated_customers + conflicting_customers
              + unknown_customers + absent_customers = 0 AS is_clean
FROM counts
