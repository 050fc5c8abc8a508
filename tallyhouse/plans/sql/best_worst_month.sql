WITH v AS (SELECT * FROM sale_records WHERE revenue > 0), m AS (SELECT strftime(sale_date, '%Y-%m') AS year_month, CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue, COUNT(*) AS number_of_sales
          FROM v WHERE sale_date IS NOT NULL GROUP BY 1)
(SELECT 'best' AS kind, * FROM m ORDER BY total_revenue DESC, year_month LIMIT 1)
UNION ALL
(SELECT 'worst' AS kind, * FROM m ORDER BY total_revenue ASC, year_month LIMIT 1)
