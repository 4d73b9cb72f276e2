WITH used AS (
    SELECT word, count(DISTINCT review_id) AS review_count
    FROM (SELECT review_id, unnest(regexp_extract_all(lower(review), '[\p{L}\p{N}_]+')) AS word FROM reviews)
    GROUP BY word
), meanings AS (SELECT word, antonym, unnest(senses) AS sense FROM lexicon)
SELECT used.word, review_count, list_sort(list_distinct(list(other.word))) AS synonyms,
       list_sort(list_distinct(list(other.antonym))) AS antonyms
FROM used JOIN meanings own ON own.word = used.word JOIN meanings other ON other.sense = own.sense
GROUP BY ALL
