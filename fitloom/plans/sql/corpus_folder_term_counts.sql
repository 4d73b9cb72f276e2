SELECT file_name, term, count(*) AS term_count
FROM (
    SELECT doc_id || '.txt' AS file_name, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term
    FROM documents
)
GROUP BY ALL
