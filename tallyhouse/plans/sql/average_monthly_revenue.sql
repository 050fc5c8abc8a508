WITH v AS (SELECT * FROM sale_records WHERE revenue > 0), m AS (SELECT strftime(sale_date, '%Y-%m') AS ym, SUM(revenue) AS rev FROM v WHERE sale_date IS NOT NULL GROUP BY 1)
SELECT COUNT(*) AS months, CAST(SUM(rev) AS DOUBLE) / NULLIF(COUNT(*), 0) AS avg_monthly_revenue FROM m
