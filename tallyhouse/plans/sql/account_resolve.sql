WITH k AS (SELECT username AS identifier, id, 0 AS rk, 'username' AS kind FROM blog_users WHERE username IS NOT NULL
           UNION ALL SELECT email, id, 1, 'email' FROM blog_users WHERE email IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY identifier ORDER BY id, rk) AS rn FROM k)
SELECT identifier, id AS user_id, kind AS matched_on FROM r WHERE rn = 1
