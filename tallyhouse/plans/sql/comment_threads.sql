SELECT post_id, id AS comment_id, author_name, body, created_at,
       ROW_NUMBER() OVER (PARTITION BY post_id ORDER BY created_at ASC NULLS FIRST, id) AS position
FROM blog_comments WHERE post_id IN (SELECT id FROM blog_posts WHERE is_deleted = false)
