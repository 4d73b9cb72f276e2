WITH latest AS (
    SELECT user_id, item_id, rating FROM ratings WHERE isfinite(rating)
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) = 1
), cells AS (SELECT * FROM latest WHERE rating > 0),
items AS (SELECT item_id, sum(rating * rating) AS squares FROM cells GROUP BY item_id),
products AS (
    SELECT a.item_id AS i, b.item_id AS j, sum(a.rating * b.rating) AS product
    FROM cells a JOIN cells b USING (user_id) GROUP BY ALL
), gaps AS (
    SELECT a.item_id, b.item_id AS neighbour_id, a.squares + b.squares - 2 * coalesce(product, 0) AS gap
    FROM items a CROSS JOIN items b LEFT JOIN products ON i = a.item_id AND j = b.item_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(gap, 9), neighbour_id)::INT AS neighbour_rank,
       neighbour_id, sqrt(gap) AS distance
FROM gaps
WHERE round(gap, 9) > 0
QUALIFY neighbour_rank <= 3
