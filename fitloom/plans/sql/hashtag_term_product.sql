WITH latest AS (
    SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
), tagged AS (
    SELECT hashtag, author_id, count(*) AS uses
    FROM (SELECT author_id, unnest(hashtags) AS hashtag FROM latest)
    WHERE hashtag IS NOT NULL
    GROUP BY ALL
), written AS (
    SELECT author_id, term, count(*) AS uses
    FROM (SELECT author_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM latest)
    GROUP BY ALL
)
SELECT hashtag, term, sum(tagged.uses * written.uses)::BIGINT AS weight
FROM tagged JOIN written USING (author_id)
GROUP BY ALL
