SELECT ROW_NUMBER() OVER (ORDER BY e.ts DESC, e.seq DESC) AS position, e.seq AS sale_id, e.product_id, p.sku, p.name,
       e.quantity, e.unit_price, CAST(e.quantity * e.unit_price AS DECIMAL(38,2)) AS total_price, e.ts AS sold_at
FROM stock_events e JOIN stock_products p ON p.id = e.product_id
WHERE e.action = 'sale'
