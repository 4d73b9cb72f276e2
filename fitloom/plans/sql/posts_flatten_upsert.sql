WITH latest AS (
    SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
)
SELECT post_id, fetched_at, text, retweeted, author.place AS place, author.screen_name AS screen_name,
       author.verified AS verified_user, author.followers_count AS followers_count,
       author.friends_count AS friends_count, followers_count / nullif(friends_count, 0) AS friendship_coeff
FROM latest
