WITH v AS (SELECT * FROM sale_records WHERE revenue > 0),
k AS (SELECT CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,2)) AS total_revenue, COUNT(*) AS transactions,
             CAST(SUM(revenue) AS DOUBLE) / NULLIF(COUNT(*), 0) AS avg_transaction,
             COUNT(DISTINCT customer_id) AS customers, COUNT(DISTINCT product) AS products FROM v),
m AS (SELECT strftime(sale_date, '%Y-%m') AS ym, CAST(SUM(revenue) AS DOUBLE) AS rev FROM v WHERE sale_date IS NOT NULL GROUP BY 1),
n AS (SELECT rev, ROW_NUMBER() OVER (ORDER BY ym) AS up, ROW_NUMBER() OVER (ORDER BY ym DESC) AS down FROM m),
s AS (SELECT AVG(rev) FILTER (WHERE down <= 3) AS recent_avg,
             CASE WHEN COUNT(*) >= 6 THEN AVG(rev) FILTER (WHERE down > 3 AND down <= 6) ELSE AVG(rev) FILTER (WHERE up <= 3) END AS older_avg,
             COUNT(*) AS months FROM n),
t AS (SELECT CASE WHEN months = 0 THEN 'stable' WHEN recent_avg > older_avg THEN 'increasing' ELSE 'decreasing' END AS trend,
             CASE WHEN older_avg > 0 THEN abs(recent_avg - older_avg) / older_avg * 100 ELSE 0.0 END AS trend_pct FROM s),
p AS (SELECT product AS name, SUM(revenue) AS rev FROM v WHERE product IS NOT NULL GROUP BY 1 ORDER BY rev DESC, name LIMIT 1),
r AS (SELECT region AS name, SUM(revenue) AS rev FROM v WHERE region IS NOT NULL GROUP BY 1 ORDER BY rev DESC, name LIMIT 1),
c AS (SELECT category AS name, SUM(revenue) AS rev FROM v WHERE category IS NOT NULL GROUP BY 1 ORDER BY rev DESC, name LIMIT 1)
SELECT k.total_revenue, k.transactions, k.avg_transaction, k.customers, k.products, t.trend, t.trend_pct,
       CAST((SELECT rev FROM p) AS DOUBLE) / NULLIF(CAST(k.total_revenue AS DOUBLE), 0) * 100 AS top_product_pct,
       (SELECT name FROM r) AS top_region,
       CAST((SELECT rev FROM r) AS DOUBLE) / NULLIF(CAST(k.total_revenue AS DOUBLE), 0) * 100 AS top_region_pct,
       (SELECT name FROM c) AS top_category
FROM k, t
