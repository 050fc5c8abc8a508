WITH e AS (SELECT * FROM stock_events WHERE product_id IN (SELECT id FROM stock_products)),
s AS (SELECT *, sum(CASE WHEN action = 'set' AND quantity IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY product_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS seg FROM e)
SELECT seq, product_id, action, quantity,
       CAST(sum(CASE WHEN quantity IS NULL THEN 0 WHEN action = 'set' THEN quantity WHEN action = 'adjust' THEN quantity WHEN action = 'sale' THEN -quantity ELSE 0 END)
            OVER (PARTITION BY product_id, seg ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS stock_after,
       last(CASE WHEN quantity IS NOT NULL THEN ts END IGNORE NULLS) OVER (PARTITION BY product_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS last_updated
FROM s
