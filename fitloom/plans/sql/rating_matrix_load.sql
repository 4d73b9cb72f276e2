WITH latest AS (
    SELECT user_id, item_id, rating FROM ratings WHERE isfinite(rating)
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) = 1
), cells AS (SELECT * FROM latest WHERE rating > 0)
SELECT user_id, list(item_id ORDER BY item_id) AS item_ids, list(rating ORDER BY item_id) AS item_ratings,
       user_count, item_count, 1 - rated / (user_count * item_count) AS sparsity
FROM cells,
     (SELECT count(DISTINCT user_id) AS user_count, count(DISTINCT item_id) AS item_count, count(*) AS rated FROM cells)
GROUP BY ALL
