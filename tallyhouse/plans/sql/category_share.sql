WITH v AS (SELECT * FROM sale_records WHERE revenue > 0), g AS (SELECT category, CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue FROM v WHERE category IS NOT NULL GROUP BY category)
SELECT category, total_revenue, CAST(total_revenue AS DOUBLE) / CAST(SUM(total_revenue) OVER () AS DOUBLE) * 100 AS share_pct FROM g
