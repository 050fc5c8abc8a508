WITH p AS (SELECT DISTINCT username FROM account_events WHERE action = 'login' AND username IS NOT NULL),
u AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY username ORDER BY id) AS rn FROM shop_users)
SELECT p.username, u.id IS NOT NULL AS found, u.id AS user_id, u.full_name, u.active, u.role
FROM p LEFT JOIN u ON u.username = p.username AND u.rn = 1
