WITH kept AS (
    SELECT [token FOR token IN regexp_extract_all(review, '[\p{L}\p{N}_]+|[^\p{Z}\t-\r\x{85}]')
            IF NOT regexp_full_match(token, '[[:punct:]]')] AS tokens
    FROM reviews
)
SELECT n::INT AS n, ngram, count(*) AS frequency
FROM (
    SELECT n, unnest([array_to_string(tokens[i:i + n - 1], ' ') FOR i IN range(1, len(tokens) - n + 2)]) AS ngram
    FROM kept, range(1, 5) AS lengths(n)
)
GROUP BY ALL
