WITH k AS (SELECT product_id, max(CASE WHEN action = 'set' AND quantity IS NOT NULL THEN seq END) AS at FROM stock_events GROUP BY product_id),
l AS (SELECT e.product_id, sum(CASE WHEN action = 'sale' THEN -quantity ELSE quantity END) AS stock
      FROM stock_events e JOIN k ON k.product_id = e.product_id WHERE k.at IS NULL OR e.seq >= k.at GROUP BY e.product_id),
u AS (SELECT product_id, sum(quantity) AS sold FROM stock_events WHERE action = 'sale' AND ts > (SELECT max(ts) FROM stock_events) - INTERVAL 30 DAY GROUP BY product_id),
j AS (SELECT p.id, p.sku, p.name, CAST(COALESCE(l.stock, 0) AS BIGINT) AS stock, CAST(COALESCE(u.sold, 0) AS BIGINT) AS units_sold
      FROM stock_products p LEFT JOIN l ON l.product_id = p.id LEFT JOIN u ON u.product_id = p.id)
SELECT *, CASE WHEN units_sold > 0 THEN stock * 30 / units_sold END AS days_of_cover, greatest(units_sold - stock, 0) AS order_quantity FROM j
