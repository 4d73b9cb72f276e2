WITH latest AS (
    SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
), units AS (
    SELECT word, unnest(range(32)) AS axis, unnest(v) / sqrt(list_sum([x * x FOR x IN v])) AS x
    FROM (SELECT word, vector::DOUBLE[] AS v FROM lexicon)
    WHERE len(v) = 32 AND len([x FOR x IN v IF isfinite(x)]) = 32 AND len([x FOR x IN v IF x <> 0]) > 0
), members AS (
    SELECT post_id, word, x, avg(x) OVER (PARTITION BY post_id, axis) AS mean
    FROM (SELECT DISTINCT post_id, lower(unnest(hashtags)) AS word FROM latest) JOIN units USING (word)
), scored AS (
    SELECT post_id, word, sum(x * mean) / sqrt(sum(mean * mean)) AS cosine
    FROM members GROUP BY ALL HAVING sum(mean * mean) > 0
)
SELECT post_id, count(*) OVER (PARTITION BY post_id)::INT AS group_size, word AS odd_word, cosine
FROM scored
QUALIFY group_size >= 3 AND row_number() OVER (PARTITION BY post_id ORDER BY round(cosine, 9), word) = 1
