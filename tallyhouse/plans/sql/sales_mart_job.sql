SELECT strftime(sale_date, '%Y-%m') AS year_month, product, category, region, count(*) AS number_of_sales,
       CAST(COALESCE(sum(quantity), 0) AS BIGINT) AS total_quantity, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue
FROM sale_records WHERE revenue > 0 GROUP BY ALL
