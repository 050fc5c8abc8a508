WITH v AS (SELECT * FROM sale_records WHERE revenue > 0)
SELECT CAST(year(sale_date) AS INT) AS year, CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity, COUNT(*) AS number_of_sales
FROM v WHERE sale_date IS NOT NULL GROUP BY 1 ORDER BY 1
