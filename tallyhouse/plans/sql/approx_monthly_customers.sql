WITH v AS (SELECT * FROM sale_records WHERE revenue > 0)
SELECT strftime(sale_date, '%Y-%m') AS year_month, COUNT(*) AS sale_rows, CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue,
       COUNT(DISTINCT customer_id) AS approx_customers
FROM v WHERE sale_date IS NOT NULL GROUP BY 1 ORDER BY 1
