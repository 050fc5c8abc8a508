WITH v AS (SELECT * FROM sale_records WHERE revenue > 0), m AS (SELECT strftime(sale_date, '%Y-%m') AS year_month, CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue, COUNT(*) AS number_of_sales
          FROM v WHERE sale_date IS NOT NULL GROUP BY 1)
SELECT year_month, total_revenue, number_of_sales,
       (CAST(total_revenue AS DOUBLE) / CAST(LAG(total_revenue) OVER w AS DOUBLE) - 1) * 100 AS revenue_growth,
       (CAST(number_of_sales AS DOUBLE) / CAST(LAG(number_of_sales) OVER w AS DOUBLE) - 1) * 100 AS sales_growth
FROM m WINDOW w AS (ORDER BY year_month) ORDER BY year_month
