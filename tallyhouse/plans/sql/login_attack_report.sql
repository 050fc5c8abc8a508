WITH f AS (SELECT seq, username, ts, lag(ts) OVER u AS before FROM account_events
           WHERE action = 'login' AND username IS NOT NULL AND password_ok IS NOT TRUE WINDOW u AS (PARTITION BY username ORDER BY seq)),
g AS (SELECT *, sum(CASE WHEN ts <= before + INTERVAL 15 MINUTE THEN 0 ELSE 1 END) OVER (PARTITION BY username ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run FROM f),
r AS (SELECT min(seq) AS first_seq, username, arg_min(ts, seq) AS first_ts, arg_max(ts, seq) AS last_ts, count(*) AS failures FROM g GROUP BY username, run)
SELECT first_seq, username, first_ts, last_ts, failures, failures >= 5 AS is_attack,
       EXISTS (SELECT 1 FROM account_events e WHERE e.action = 'login' AND e.username = r.username AND e.password_ok AND e.seq > r.first_seq AND e.ts <= r.last_ts + INTERVAL 15 MINUTE) AS breached
FROM r
