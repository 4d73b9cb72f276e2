WITH counts AS (
    SELECT review_id, term, count(*) AS c
    FROM (SELECT review_id, unnest(regexp_extract_all(lower(review), '[\p{L}\p{N}_]{2,}')) AS term FROM reviews)
    GROUP BY ALL
)
SELECT *, weight / max(weight) FILTER (term_a = term_b) OVER (PARTITION BY term_a) AS relative_weight
FROM (
    SELECT a.term AS term_a, b.term AS term_b, sum(a.c * b.c)::BIGINT AS weight
    FROM counts a JOIN counts b USING (review_id) GROUP BY ALL
)
