SELECT sale_id, sale_date, CAST(year(sale_date) AS INT) AS year, CAST(month(sale_date) AS INT) AS month,
       strftime(sale_date, '%Y-%m') AS year_month, strftime(sale_date, '%B') AS month_name,
       CAST(quarter(sale_date) AS INT) AS quarter,
       CAST(year(sale_date) AS VARCHAR) || 'Q' || CAST(quarter(sale_date) AS VARCHAR) AS year_quarter,
       strftime(sale_date, '%A') AS weekday
FROM sale_records
