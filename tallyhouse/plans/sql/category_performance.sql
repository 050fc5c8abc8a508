WITH v AS (SELECT * FROM sale_records WHERE revenue > 0), g AS (
  SELECT category, CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue,
         CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity, COUNT(*) AS number_of_sales,
         CAST(SUM(unit_price) AS DOUBLE) / NULLIF(COUNT(unit_price), 0) AS avg_price
  FROM v WHERE category IS NOT NULL GROUP BY category)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC, category) AS INT) AS position, * FROM g ORDER BY position
