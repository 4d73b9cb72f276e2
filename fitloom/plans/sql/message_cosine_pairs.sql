WITH counts AS (
    SELECT message_id, term, count(*) AS term_count
    FROM (SELECT *, unnest(regexp_extract_all(lower(raw_text), '[\p{L}\p{N}_]{2,}')) AS term FROM forum_messages)
    WHERE term NOT IN (SELECT word FROM lexicon WHERE is_stop)
    GROUP BY ALL
), units AS (
    SELECT message_id, term, term_count / sqrt(sum(term_count * term_count) OVER (PARTITION BY message_id)) AS v
    FROM counts
)
SELECT a.message_id AS message_id_a, b.message_id AS message_id_b, sum(a.v * b.v) AS cosine
FROM units a JOIN units b ON a.term = b.term AND a.message_id < b.message_id
GROUP BY ALL
HAVING round(cosine, 9) >= 0.8
