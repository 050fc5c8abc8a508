WITH live AS (SELECT * FROM blog_posts WHERE is_deleted = false),
h AS (SELECT DISTINCT seq, post_id, ts FROM post_hits WHERE post_id IN (SELECT id FROM live)),
c AS (SELECT post_id, count(DISTINCT seq) AS hits, max(ts) AS last_hit FROM h GROUP BY post_id)
SELECT live.id, CAST(COALESCE(live.views, 0) + COALESCE(c.hits, 0) AS BIGINT) AS views, COALESCE(c.last_hit, live.updated_at) AS updated_at
FROM live LEFT JOIN c ON c.post_id = live.id
