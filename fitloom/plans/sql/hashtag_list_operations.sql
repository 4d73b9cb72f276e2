WITH latest AS (
    SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
), lists AS (
    SELECT post_id, [tag FOR tag IN coalesce(hashtags, []) IF tag IS NOT NULL] AS l, ['camera', 'quolvex7'] AS t
    FROM latest
)
SELECT post_id, len(l)::INT AS tag_count, l[-2] AS second_last,
       [tag FOR tag IN [l[2], l[4]] IF tag IS NOT NULL] AS stepped,
       len([tag FOR tag IN l IF tag = 'camera'])::INT AS camera_count, list_position(l, 'camera') - 1 AS camera_index,
       list_filter(l, lambda tag, i: i IS DISTINCT FROM list_position(l, 'camera')) || ['new'] AS edited,
       list_reverse_sort(l) AS sorted_desc,
       CASE WHEN l < list_reverse(l) THEN -1 WHEN l > list_reverse(l) THEN 1 ELSE 0 END AS versus_reversed,
       list_sort([tag FOR tag IN list_distinct(l || t) IF list_contains(l, tag) <> list_contains(t, tag)])
           AS either_only,
       list_has_all(t, l) AS is_subset
FROM lists
