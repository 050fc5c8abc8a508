WITH sp AS (SELECT * FROM stock_products), bu AS (SELECT * FROM blog_users), bp AS (SELECT * FROM blog_posts), bc AS (SELECT * FROM blog_comments)
SELECT 'stock_products' AS table_name, 'primary_key' AS rule, 'id' AS "column", CAST(id AS VARCHAR) AS row_key FROM sp WHERE id IN (SELECT id FROM sp GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'blog_users', 'primary_key', 'id', CAST(id AS VARCHAR) FROM bu WHERE id IN (SELECT id FROM bu GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'blog_posts', 'primary_key', 'id', CAST(id AS VARCHAR) FROM bp WHERE id IN (SELECT id FROM bp GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'blog_comments', 'primary_key', 'id', CAST(id AS VARCHAR) FROM bc WHERE id IN (SELECT id FROM bc GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'stock_products', 'unique', 'sku', sku FROM sp WHERE sku IN (SELECT sku FROM sp GROUP BY sku HAVING count(*) > 1)
UNION ALL SELECT 'blog_users', 'unique', 'username', username FROM bu WHERE username IN (SELECT username FROM bu GROUP BY username HAVING count(*) > 1)
UNION ALL SELECT 'blog_users', 'unique', 'email', email FROM bu WHERE email IN (SELECT email FROM bu GROUP BY email HAVING count(*) > 1)
UNION ALL SELECT 'stock_products', 'not_null', 'sku', CAST(id AS VARCHAR) FROM sp WHERE sku IS NULL
UNION ALL SELECT 'stock_products', 'not_null', 'name', CAST(id AS VARCHAR) FROM sp WHERE name IS NULL
UNION ALL SELECT 'blog_users', 'not_null', 'username', CAST(id AS VARCHAR) FROM bu WHERE username IS NULL
UNION ALL SELECT 'blog_users', 'not_null', 'email', CAST(id AS VARCHAR) FROM bu WHERE email IS NULL
UNION ALL SELECT 'blog_posts', 'not_null', 'title', CAST(id AS VARCHAR) FROM bp WHERE title IS NULL
UNION ALL SELECT 'blog_posts', 'not_null', 'content', CAST(id AS VARCHAR) FROM bp WHERE content IS NULL
UNION ALL SELECT 'blog_comments', 'not_null', 'post_id', CAST(id AS VARCHAR) FROM bc WHERE post_id IS NULL
UNION ALL SELECT 'blog_comments', 'not_null', 'author_name', CAST(id AS VARCHAR) FROM bc WHERE author_name IS NULL
UNION ALL SELECT 'blog_comments', 'not_null', 'body', CAST(id AS VARCHAR) FROM bc WHERE body IS NULL
UNION ALL SELECT 'stock_events', 'foreign_key', 'product_id', CAST(seq AS VARCHAR) FROM stock_events WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM sp WHERE id IS NOT NULL)
UNION ALL SELECT 'blog_comments', 'foreign_key', 'post_id', CAST(id AS VARCHAR) FROM bc WHERE post_id IS NOT NULL AND post_id NOT IN (SELECT id FROM bp WHERE id IS NOT NULL)
UNION ALL SELECT 'blog_comments', 'foreign_key', 'user_id', CAST(id AS VARCHAR) FROM bc WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM bu WHERE id IS NOT NULL)
UNION ALL SELECT 'blog_posts', 'foreign_key', 'author_id', CAST(id AS VARCHAR) FROM bp WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT id FROM bu WHERE id IS NOT NULL)
