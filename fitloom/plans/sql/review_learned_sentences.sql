WITH pieces AS (
    SELECT review_id, unnest(found) AS piece, unnest(range(len(found))) AS place
    FROM (SELECT review_id, regexp_extract_all(review, '[^\p{Z}\t-\r\x{85}]+[\p{Z}\t-\r\x{85}]*') AS found FROM reviews)
), words AS (
    SELECT *, regexp_extract(piece, '[^\p{Z}\t-\r\x{85}]+') AS word FROM pieces
), candidates AS (
    SELECT regexp_replace(lower(word), '\.$', '') AS stem,
           count(*) FILTER (suffix(word, '.')) AS k, count(*) FILTER (NOT suffix(word, '.')) AS m,
           (SELECT avg(suffix(word, '.')::INT) FROM words) AS p
    FROM words
    GROUP BY stem
), abbreviations AS (
    SELECT stem || '.' AS dotted
    FROM (SELECT *, length(replace(stem, '.', '')) AS letters FROM candidates)
    WHERE regexp_full_match(stem, '\p{L}+(\.\p{L}+)*') AND CASE WHEN k > 0 AND p < 1 THEN
        2 * (k * ln(0.99 / p) + m * ln(0.01 / (1 - p))) * (length(stem) - letters + 1) * exp(-letters) * pow(letters, -m)
    END >= 0.3
), judged AS (
    SELECT *, regexp_matches(word, '[.!?]$') AND (
               lower(word) NOT IN (SELECT dotted FROM abbreviations)
               OR regexp_matches(next_word, '^\p{Lu}') AND lower(next_word) IN (SELECT word FROM words)
           ) AS closes
    FROM (SELECT *, lead(word) OVER (PARTITION BY review_id ORDER BY place) AS next_word FROM words)
)
SELECT review_id, sentence_no,
       regexp_replace(string_agg(piece, '' ORDER BY place), '[\p{Z}\t-\r\x{85}]+$', '') AS sentence
FROM (
    SELECT *, (count(*) FILTER (closes) OVER (
               PARTITION BY review_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ))::INT AS sentence_no
    FROM judged
)
GROUP BY review_id, sentence_no
