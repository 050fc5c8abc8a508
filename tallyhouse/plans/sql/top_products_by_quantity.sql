WITH v AS (SELECT * FROM sale_records WHERE revenue > 0), g AS (
  SELECT product, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity,
         CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue, COUNT(*) AS number_of_sales
  FROM v WHERE product IS NOT NULL GROUP BY product)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_quantity DESC, product) AS INT) AS rank, product, total_quantity, total_revenue, number_of_sales
FROM g ORDER BY total_quantity DESC, product LIMIT 10
