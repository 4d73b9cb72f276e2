WITH split AS (SELECT *, regexp_extract_all(lower(coalesce(review, '')), '[\p{L}\p{N}_]+') AS found FROM reviews),
words AS (SELECT review_id, unnest(range(len(found))) AS place, unnest(found) AS word FROM split),
vocabulary AS (
    SELECT word, 1 + row_number() OVER (ORDER BY count(DISTINCT review_id) DESC, word) AS word_id
    FROM words GROUP BY word HAVING count(DISTINCT review_id) >= 10 QUALIFY word_id <= 20001
), encoded AS (
    SELECT review_id, list(coalesce(word_id, 1)::INT ORDER BY place) AS ids
    FROM words LEFT JOIN vocabulary USING (word) GROUP BY review_id
)
SELECT review_id, ([0 FOR i IN range(80)] || coalesce(ids, []))[-80:] AS word_ids, len(found)::INT AS word_count,
       CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN 0 END AS label
FROM split LEFT JOIN encoded USING (review_id)
