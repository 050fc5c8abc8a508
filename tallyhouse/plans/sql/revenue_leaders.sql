WITH v AS (SELECT * FROM sale_records WHERE revenue > 0), tot AS (SELECT CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,2)) AS total_revenue FROM v),
p AS (SELECT product AS name, SUM(revenue) AS rev FROM v WHERE product IS NOT NULL GROUP BY 1 ORDER BY rev DESC, name LIMIT 1),
r AS (SELECT region AS name, SUM(revenue) AS rev FROM v WHERE region IS NOT NULL GROUP BY 1 ORDER BY rev DESC, name LIMIT 1),
c AS (SELECT category AS name, SUM(revenue) AS rev FROM v WHERE category IS NOT NULL GROUP BY 1 ORDER BY rev DESC, name LIMIT 1)
SELECT tot.total_revenue,
       (SELECT name FROM p) AS top_product,
       CAST((SELECT rev FROM p) AS DOUBLE) / NULLIF(CAST(tot.total_revenue AS DOUBLE), 0) * 100 AS top_product_pct,
       (SELECT name FROM r) AS top_region,
       CAST((SELECT rev FROM r) AS DOUBLE) / NULLIF(CAST(tot.total_revenue AS DOUBLE), 0) * 100 AS top_region_pct,
       (SELECT name FROM c) AS top_category
FROM tot
