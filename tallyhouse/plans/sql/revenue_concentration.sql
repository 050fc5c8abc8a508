WITH v AS (SELECT * FROM sale_records WHERE revenue > 0), p AS (SELECT product, SUM(revenue) AS rev FROM v WHERE product IS NOT NULL GROUP BY product),
t AS (SELECT rev FROM p ORDER BY rev DESC, product LIMIT 5)
SELECT CAST(5 AS INT) AS top_k, CAST(COALESCE((SELECT SUM(rev) FROM t), 0) AS DECIMAL(38,2)) AS top_revenue,
       CAST(COALESCE((SELECT SUM(revenue) FROM v), 0) AS DECIMAL(38,2)) AS total_revenue,
       CAST((SELECT SUM(rev) FROM t) AS DOUBLE) / NULLIF(CAST((SELECT SUM(revenue) FROM v) AS DOUBLE), 0) * 100 AS share_pct
