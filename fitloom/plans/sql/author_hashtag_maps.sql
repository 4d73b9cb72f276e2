WITH latest AS (
    SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
), uses AS (
    SELECT author_id, tag, count(*) FILTER (created_at < TIMESTAMP '2024-03-08') AS earlier,
           count(*) - earlier AS later, CASE WHEN later > 0 THEN later ELSE earlier END AS uses
    FROM (SELECT author_id, created_at, unnest(hashtags) AS tag FROM latest)
    WHERE tag IS NOT NULL GROUP BY author_id, tag
), listed AS (
    SELECT author_id, coalesce(list(tag ORDER BY tag) FILTER (tag <> 'quolvex7'), []) AS tag_keys,
           coalesce(list(uses.uses ORDER BY tag) FILTER (tag <> 'quolvex7'), []) AS tag_values,
           coalesce(max(uses.uses) FILTER (tag = 'camera'), 0) AS camera_uses,
           coalesce(bool_and(earlier = later), true) AS unchanged
    FROM (SELECT DISTINCT author_id FROM latest) LEFT JOIN uses USING (author_id) GROUP BY author_id
)
SELECT author_id, map(tag_keys, tag_values) AS updated, tag_keys, tag_values, camera_uses, unchanged FROM listed
