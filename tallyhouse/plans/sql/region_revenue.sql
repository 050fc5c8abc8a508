WITH v AS (SELECT * FROM sale_records WHERE revenue > 0), g AS (SELECT region, CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue FROM v WHERE region IS NOT NULL GROUP BY region)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC, region) AS INT) AS position, region, total_revenue FROM g ORDER BY position
