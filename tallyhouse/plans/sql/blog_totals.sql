SELECT (SELECT count(*) FROM blog_posts WHERE is_deleted = false) AS posts,
       (SELECT CAST(COALESCE(sum(views), 0) AS BIGINT) FROM blog_posts) AS views,
       (SELECT count(*) FROM blog_comments) AS comments
