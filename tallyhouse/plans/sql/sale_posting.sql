SELECT seq AS sale_id, product_id, quantity, unit_price, CAST(quantity * unit_price AS DECIMAL(38,2)) AS total_price, ts AS sold_at
FROM stock_events WHERE action = 'sale' AND quantity IS NOT NULL AND unit_price IS NOT NULL
