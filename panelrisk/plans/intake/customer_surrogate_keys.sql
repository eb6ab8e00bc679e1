WITH unsigned AS (
    SELECT customer_id, IF(regexp_full_match(right(customer_id, 16), '[0-9a-fA-F]{16}'),
                           try_cast('0x' || right(customer_id, 16) AS UBIGINT), NULL)::HUGEINT AS number
    FROM (SELECT DISTINCT customer_id FROM {statements})
)
SELECT customer_id, md5(customer_id) AS hash_key,
       (number - IF(number >= 1::HUGEINT << 63, 1::HUGEINT << 64, 0))::BIGINT AS short_key,
       count(number) OVER (PARTITION BY number) > 1 AS collides
FROM unsigned
