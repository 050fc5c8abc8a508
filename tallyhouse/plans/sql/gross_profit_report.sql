WITH s AS (SELECT strftime(e.ts, '%Y-%m') AS year_month, p.category, e.quantity, e.quantity * e.unit_price AS revenue, e.quantity * p.cost_price AS cost
           FROM stock_events e JOIN stock_products p ON p.id = e.product_id WHERE e.action = 'sale' AND e.quantity IS NOT NULL AND e.unit_price IS NOT NULL)
SELECT year_month, category, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(cost) AS DECIMAL(38,2)) AS cost,
       CAST(sum(revenue) - sum(cost) AS DECIMAL(38,2)) AS profit, CAST(sum(revenue) - sum(cost) AS DOUBLE) / NULLIF(CAST(sum(revenue) AS DOUBLE), 0) * 100 AS margin_pct
FROM s GROUP BY year_month, category
