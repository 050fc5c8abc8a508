WITH vis AS (SELECT * FROM blog_posts WHERE is_deleted = false AND (status = 'published' OR (status = 'draft' AND scheduled_for <= CAST(timezone('UTC', now()) AS TIMESTAMP)))), n AS (SELECT id, ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS rn FROM vis),
c AS (SELECT greatest(1, CAST(ceil(count(*) / 5.0) AS BIGINT)) AS pages FROM vis)
SELECT id, CAST(rn AS INT) AS place, CAST(1 AS INT) AS page, pages, false AS has_prev, 1 < pages AS has_next
FROM n, c WHERE rn BETWEEN 1 AND 5
