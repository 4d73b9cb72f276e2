WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY author_id ORDER BY created_at) + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT post_id, author_id, created_at FROM posts)
)
SELECT author_id, min(created_at) AS session_start, max(created_at) AS last_post_at, count(*) AS post_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY author_id ORDER BY created_at) AS session_no FROM marked)
GROUP BY author_id, session_no
