WITH h AS (SELECT DISTINCT seq, CAST(ts AS DATE) AS day, post_id, user_id FROM post_hits WHERE post_id IN (SELECT id FROM blog_posts WHERE is_deleted = false)),
n AS (SELECT user_id, min(day) AS day FROM h WHERE user_id IS NOT NULL GROUP BY user_id),
t AS (SELECT day, post_id, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, post_id) AS place FROM h GROUP BY day, post_id)
SELECT day, count(*) AS hits, count(*) FILTER (user_id IS NULL) AS guest_hits, count(DISTINCT user_id) AS readers,
       (SELECT count(*) FROM n WHERE n.day = h.day) AS new_readers, count(DISTINCT post_id) AS posts_read, (SELECT post_id FROM t WHERE t.day = h.day AND place = 1) AS top_post
FROM h GROUP BY day
