WITH vis AS (SELECT * FROM blog_posts WHERE is_deleted = false AND (status = 'published' OR (status = 'draft' AND scheduled_for <= CAST(timezone('UTC', now()) AS TIMESTAMP))))
SELECT id, title FROM vis
