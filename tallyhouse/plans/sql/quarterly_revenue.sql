WITH v AS (SELECT * FROM sale_records WHERE revenue > 0)
SELECT CAST(year(sale_date) AS VARCHAR) || 'Q' || CAST(quarter(sale_date) AS VARCHAR) AS year_quarter,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue
FROM v WHERE sale_date IS NOT NULL GROUP BY 1 ORDER BY 1
