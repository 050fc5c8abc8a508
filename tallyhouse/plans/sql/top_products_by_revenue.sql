WITH v AS (SELECT * FROM sale_records WHERE revenue > 0), g AS (
  SELECT product, CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue,
         CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity, COUNT(*) AS number_of_sales
  FROM v WHERE product IS NOT NULL GROUP BY product)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC, product) AS INT) AS rank, product, total_revenue, total_quantity, number_of_sales
FROM g ORDER BY total_revenue DESC, product LIMIT 10
