SELECT id, created_at, ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS position FROM blog_posts
