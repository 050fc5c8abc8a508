WITH v AS (SELECT * FROM sale_records WHERE revenue > 0)
SELECT CAST(isodow(sale_date) AS INT) AS day_number, strftime(sale_date, '%A') AS weekday,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue
FROM v WHERE sale_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1
