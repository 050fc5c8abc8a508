WITH v AS (SELECT * FROM sale_records WHERE revenue > 0), y AS (SELECT CAST(year(sale_date) AS INT) AS yr, CAST(SUM(revenue) AS DECIMAL(38,2)) AS rev FROM v WHERE sale_date IS NOT NULL GROUP BY 1),
t AS (SELECT yr AS to_year, rev AS to_revenue, LAG(yr) OVER (ORDER BY yr) AS from_year, LAG(rev) OVER (ORDER BY yr) AS from_revenue,
             ROW_NUMBER() OVER (ORDER BY yr DESC) AS back FROM y)
SELECT from_year, to_year, from_revenue, to_revenue,
       CAST(to_revenue - from_revenue AS DOUBLE) / CAST(from_revenue AS DOUBLE) * 100 AS growth_pct
FROM t WHERE back = 1 AND from_year IS NOT NULL
