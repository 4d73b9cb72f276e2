SELECT time_bucket(INTERVAL 30 MINUTE, created_at) - shift AS window_start, keyword,
       count(DISTINCT (post_id, created_at)) AS post_count
FROM posts, (VALUES ('quolvex'), ('camera'), ('screen')) AS keywords(keyword),
     (VALUES (INTERVAL 0 MINUTE), (INTERVAL 30 MINUTE)) AS shifts(shift)
WHERE contains(lower(text), keyword)
  AND window_start + INTERVAL 1 HOUR <= (SELECT max(created_at) - INTERVAL 2 DAY FROM posts)
GROUP BY ALL
