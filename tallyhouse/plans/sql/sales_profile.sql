WITH v AS (SELECT * FROM sale_records WHERE revenue > 0)
SELECT COUNT(*) AS sale_rows, MIN(sale_date) AS first_date, MAX(sale_date) AS last_date,
       COUNT(DISTINCT product) AS products, COUNT(DISTINCT customer_id) AS customers,
       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,2)) AS total_revenue
FROM v
