WITH tokens AS (
    SELECT review_id, unnest(range(len(found))) AS place, unnest(found) AS token
    FROM (SELECT review_id, regexp_extract_all(review, '[\p{L}\p{N}_]+|[^\p{Z}\t-\r\x{85}]') AS found FROM reviews)
)
SELECT review_id,
       CASE WHEN review IS NOT NULL THEN coalesce(string_agg(coalesce(lemma, token), ' ' ORDER BY place), '') END
           AS lemmatized,
       count(token)::INT AS token_count, (count(*) FILTER (lemma <> token))::INT AS changed_count
FROM reviews LEFT JOIN tokens USING (review_id) LEFT JOIN lexicon ON word = lower(token)
GROUP BY review_id, review
