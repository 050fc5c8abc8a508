WITH e AS (SELECT * FROM stock_events WHERE product_id IN (SELECT id FROM stock_products)),
ls AS (SELECT product_id, max(seq) FILTER (WHERE action = 'set' AND quantity IS NOT NULL) AS set_seq FROM e GROUP BY product_id),
lv AS (SELECT e.product_id,
              COALESCE(max(CASE WHEN e.seq = ls.set_seq THEN e.quantity END), 0)
              + COALESCE(sum(CASE WHEN (ls.set_seq IS NULL OR e.seq > ls.set_seq) AND e.quantity IS NOT NULL
                                  THEN CASE e.action WHEN 'adjust' THEN e.quantity WHEN 'sale' THEN -e.quantity ELSE 0 END END), 0) AS stock
       FROM e JOIN ls USING (product_id) GROUP BY e.product_id)
SELECT ROW_NUMBER() OVER (ORDER BY p.name, p.id) AS position, p.id, p.sku, p.name, p.category, p.selling_price,
       CAST(COALESCE(lv.stock, 0) AS BIGINT) AS quantity
FROM stock_products p LEFT JOIN lv ON lv.product_id = p.id
