WITH t AS (SELECT *, ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS rn FROM blog_posts WHERE is_deleted = false),
c AS (SELECT post_id, count(*) AS n FROM blog_comments GROUP BY post_id)
SELECT CAST(rn AS INT) AS place, id, title, status, views, CAST(COALESCE(c.n, 0) AS BIGINT) AS comments
FROM t LEFT JOIN c ON c.post_id = t.id WHERE rn <= 10
