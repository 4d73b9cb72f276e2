WITH fetches AS (SELECT DISTINCT post_id, fetched_at, text FROM posts),
words AS (
    SELECT post_id, fetched_at, unnest(range(len(found))) AS place, unnest(found) AS word
    FROM (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS found FROM fetches)
), valued AS (
    SELECT post_id, fetched_at,
           CASE WHEN isfinite(valence) THEN valence ELSE 0 END
               * CASE WHEN bool_or(word IN ('not', 'no', 'never')) OVER before THEN -0.74 ELSE 1 END AS v
    FROM words LEFT JOIN lexicon USING (word)
    WINDOW before AS (PARTITION BY post_id, fetched_at ORDER BY place ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT post_id, fetched_at, s / sqrt(s * s + 15) AS polarity_score,
       CASE WHEN s > 0 THEN 'POSITIVE' WHEN s < 0 THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS sentiment
FROM (
    SELECT post_id, fetched_at, round(coalesce(sum(v), 0), 6) AS s
    FROM fetches LEFT JOIN valued USING (post_id, fetched_at) GROUP BY ALL
)
