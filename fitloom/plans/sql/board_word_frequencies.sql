WITH counts AS (
    SELECT board, term, count(*) AS term_count
    FROM (SELECT *, unnest(regexp_extract_all(lower(raw_text), '[\p{L}\p{N}_]{2,}')) AS term FROM forum_messages)
    WHERE term NOT IN (SELECT word FROM lexicon WHERE is_stop)
    GROUP BY ALL
)
SELECT board, row_number() OVER (PARTITION BY board ORDER BY term_count DESC, term)::INT AS term_rank, term, term_count,
       term_count / max(term_count) OVER (PARTITION BY board) AS relative_size
FROM counts
WHERE board IS NOT NULL
QUALIFY term_rank <= 200
