WITH v AS (SELECT * FROM sale_records WHERE revenue > 0)
SELECT strftime(sale_date, '%Y-%m') AS year_month, CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(SUM(revenue) AS DOUBLE) / COUNT(*) AS avg_transaction,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity, COUNT(*) AS number_of_sales,
       CAST(SUM(unit_price) AS DOUBLE) / NULLIF(COUNT(unit_price), 0) AS avg_price
FROM v WHERE sale_date IS NOT NULL GROUP BY 1 ORDER BY 1
