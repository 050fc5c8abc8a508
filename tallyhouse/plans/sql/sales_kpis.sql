WITH v AS (SELECT * FROM sale_records WHERE revenue > 0)
SELECT CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,2)) AS total_revenue, COUNT(*) AS transactions,
       CAST(SUM(revenue) AS DOUBLE) / NULLIF(COUNT(*), 0) AS avg_transaction,
       COUNT(DISTINCT customer_id) AS customers, COUNT(DISTINCT product) AS products
FROM v
