WITH words AS (
    SELECT review_id, unnest(range(len(found))) AS place, unnest(found) AS word
    FROM (SELECT *, regexp_extract_all(lower(review), '[\p{L}\p{N}_]+') AS found FROM reviews)
), valued AS (
    SELECT review_id,
           CASE WHEN isfinite(valence) THEN valence ELSE 0 END
               * CASE WHEN bool_or(word IN ('not', 'no', 'never')) OVER before THEN -0.74 ELSE 1 END AS v
    FROM words LEFT JOIN lexicon USING (word)
    WINDOW before AS (PARTITION BY review_id ORDER BY place ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
), sums AS (
    SELECT review_id, round(coalesce(sum(v), 0), 6) AS s, coalesce(sum(v + 1) FILTER (v > 0), 0) AS p,
           coalesce(sum(1 - v) FILTER (v < 0), 0) AS m, count(*) FILTER (v = 0) AS z, greatest(p + m + z, 1) AS whole
    FROM reviews LEFT JOIN valued USING (review_id) GROUP BY review_id
)
SELECT review_id, s / sqrt(s * s + 15) AS polarity_score, p / whole AS positive_score, m / whole AS negative_score,
       z / whole AS neutral_score,
       CASE WHEN s > 0 THEN 'POSITIVE' WHEN s < 0 THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS sentiment
FROM sums
