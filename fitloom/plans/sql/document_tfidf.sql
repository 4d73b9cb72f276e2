WITH counts AS (
    SELECT doc_id, term, count(*) AS c, count(*) OVER (PARTITION BY term) AS df, (SELECT count(*) FROM documents) AS n
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM documents)
    GROUP BY doc_id, term
)
SELECT doc_id, term, c / sum(c) OVER document * ln(n / df) AS plain_weight,
       raw / sqrt(sum(raw * raw) OVER document) AS smooth_weight
FROM (SELECT *, c * (1 + ln((1 + n) / (1 + df))) AS raw FROM counts)
WINDOW document AS (PARTITION BY doc_id)
