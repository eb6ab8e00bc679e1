WITH counts AS (
    SELECT doc_id, term, count(*) AS term_count
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM documents)
    GROUP BY ALL
), vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM documents)) / (1 + count(*))) + 1 AS idf
    FROM counts
    GROUP BY term
    HAVING 1000 * count(*) BETWEEN (SELECT count(*) FROM documents) AND 999 * (SELECT count(*) FROM documents)
    ORDER BY sum(term_count) DESC, term
    LIMIT 10000
)
SELECT doc_id, term, term_count, term_count * idf / sqrt(sum((term_count * idf) ^ 2) OVER (PARTITION BY doc_id)) AS weight
FROM counts JOIN vocabulary USING (term)
