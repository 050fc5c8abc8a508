WITH s AS (SELECT sale_id, sale_date, NULLIF(trim(product), '') AS product, NULLIF(trim(category), '') AS category, quantity, unit_price, revenue, customer_id, NULLIF(trim(region), '') AS region FROM sale_records),
p AS (SELECT lower(product) AS k, arg_min(product, (-n, product)) AS best FROM (SELECT product, count(*) AS n FROM s WHERE product IS NOT NULL GROUP BY product) GROUP BY 1),
c AS (SELECT lower(category) AS k, arg_min(category, (-n, category)) AS best FROM (SELECT category, count(*) AS n FROM s WHERE category IS NOT NULL GROUP BY category) GROUP BY 1),
r AS (SELECT lower(region) AS k, arg_min(region, (-n, region)) AS best FROM (SELECT region, count(*) AS n FROM s WHERE region IS NOT NULL GROUP BY region) GROUP BY 1),
d AS (SELECT DISTINCT sale_id, sale_date, p.best AS product, c.best AS category, quantity, unit_price, revenue, customer_id, r.best AS region
      FROM s LEFT JOIN p ON p.k = lower(product) LEFT JOIN c ON c.k = lower(category) LEFT JOIN r ON r.k = lower(region))
SELECT * FROM d WHERE sale_id NOT IN (SELECT sale_id FROM d GROUP BY sale_id HAVING count(*) > 1)
