WITH ledger AS (
WITH e AS (SELECT * FROM stock_events WHERE product_id IN (SELECT id FROM stock_products)),
s AS (SELECT *, sum(CASE WHEN action = 'set' AND quantity IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY product_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS seg FROM e)
SELECT seq, product_id, action, quantity,
       CAST(sum(CASE WHEN quantity IS NULL THEN 0 WHEN action = 'set' THEN quantity WHEN action = 'adjust' THEN quantity WHEN action = 'sale' THEN -quantity ELSE 0 END)
            OVER (PARTITION BY product_id, seg ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS stock_after,
       last(CASE WHEN quantity IS NOT NULL THEN ts END IGNORE NULLS) OVER (PARTITION BY product_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS last_updated
FROM s
),
l AS (SELECT seq, product_id, ts, stock_after, stock_after <= 0 AS out FROM ledger JOIN (SELECT seq, ts FROM stock_events) USING (seq)),
b AS (SELECT *, out AND NOT COALESCE(lag(out) OVER (PARTITION BY product_id ORDER BY seq), false) AS begins FROM l),
p AS (SELECT *, sum(begins::INT) OVER (PARTITION BY product_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS period FROM b),
g AS (SELECT min(seq) AS first_seq, product_id, arg_min(ts, seq) AS started_at, arg_min(ts, seq) FILTER (NOT out) AS ended_at, min(stock_after) FILTER (out) AS lowest_level
      FROM p WHERE period > 0 GROUP BY product_id, period)
SELECT first_seq, product_id, started_at, ended_at,
       date_diff('microsecond', started_at, COALESCE(ended_at, (SELECT max(ts) FROM stock_events))) / 3.6e9 AS hours, lowest_level FROM g
