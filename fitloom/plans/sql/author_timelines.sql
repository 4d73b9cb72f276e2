WITH latest AS (
    SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
)
SELECT author_id, row_number() OVER (PARTITION BY author_id ORDER BY created_at DESC, post_id DESC)::INT AS recency_rank,
       post_id, created_at, text
FROM latest
QUALIFY recency_rank <= 5
