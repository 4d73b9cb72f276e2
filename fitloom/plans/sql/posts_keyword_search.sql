WITH latest AS (
    SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
)
SELECT row_number() OVER (ORDER BY created_at DESC, post_id DESC)::INT AS recency_rank, post_id, created_at, text
FROM latest
WHERE lang = 'en' AND regexp_matches(lower(text), 'quolvex 7|quolvex7|camera')
QUALIFY recency_rank <= 10
