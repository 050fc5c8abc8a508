WITH d AS (SELECT sale_id, sale_date, product, category, quantity, unit_price, revenue, customer_id, region, COUNT(*) AS copies
           FROM sale_records GROUP BY ALL),
i AS (SELECT sale_id, COUNT(*) AS variants, SUM(copies) AS id_rows FROM d GROUP BY sale_id),
c AS (SELECT COUNT(*) FILTER (WHERE revenue IS NULL) AS revenue_null, COUNT(*) FILTER (WHERE revenue = 0) AS revenue_zero,
             COUNT(*) FILTER (WHERE revenue < 0) AS revenue_negative, COUNT(*) FILTER (WHERE sale_date IS NULL) AS date_null,
             COUNT(*) FILTER (WHERE product IS NULL) AS product_null, COUNT(*) FILTER (WHERE category IS NULL) AS category_null,
             COUNT(*) FILTER (WHERE customer_id IS NULL) AS customer_null, COUNT(*) FILTER (WHERE region IS NULL) AS region_null,
             COUNT(*) FILTER (WHERE quantity IS NULL) AS quantity_null FROM sale_records)
SELECT 'revenue_null' AS rule, revenue_null AS flagged_rows FROM c UNION ALL
SELECT 'revenue_zero', revenue_zero FROM c UNION ALL
SELECT 'revenue_negative', revenue_negative FROM c UNION ALL
SELECT 'date_null', date_null FROM c UNION ALL
SELECT 'product_null', product_null FROM c UNION ALL
SELECT 'category_null', category_null FROM c UNION ALL
SELECT 'customer_null', customer_null FROM c UNION ALL
SELECT 'region_null', region_null FROM c UNION ALL
SELECT 'quantity_null', quantity_null FROM c UNION ALL
SELECT 'repeated_row', CAST(COALESCE(SUM(copies - 1), 0) AS BIGINT) FROM d UNION ALL
SELECT 'conflicting_id', CAST(COALESCE(SUM(id_rows) FILTER (WHERE variants > 1), 0) AS BIGINT) FROM i
