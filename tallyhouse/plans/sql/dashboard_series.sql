WITH v AS (SELECT * FROM sale_records WHERE revenue > 0),
p AS (SELECT product AS label, CAST(SUM(revenue) AS DOUBLE) AS rev, CAST(COALESCE(SUM(quantity), 0) AS DOUBLE) AS qty
      FROM v WHERE product IS NOT NULL GROUP BY 1),
m AS (SELECT strftime(sale_date, '%Y-%m') AS label, CAST(SUM(revenue) AS DOUBLE) AS rev, CAST(COUNT(*) AS DOUBLE) AS cnt
      FROM v WHERE sale_date IS NOT NULL GROUP BY 1),
c AS (SELECT category AS label, CAST(SUM(revenue) AS DOUBLE) AS rev FROM v WHERE category IS NOT NULL GROUP BY 1),
r AS (SELECT region AS label, CAST(SUM(revenue) AS DOUBLE) AS rev FROM v WHERE region IS NOT NULL GROUP BY 1),
w AS (SELECT isodow(sale_date) AS d, strftime(sale_date, '%A') AS label, CAST(SUM(revenue) AS DOUBLE) AS rev
      FROM v WHERE sale_date IS NOT NULL GROUP BY 1, 2),
q AS (SELECT CAST(year(sale_date) AS VARCHAR) || 'Q' || CAST(quarter(sale_date) AS VARCHAR) AS label, CAST(SUM(revenue) AS DOUBLE) AS rev
      FROM v WHERE sale_date IS NOT NULL GROUP BY 1),
pts AS (
  SELECT 'top_revenue' AS panel, ROW_NUMBER() OVER (ORDER BY rev DESC, label) AS position, label, rev AS value FROM p
  UNION ALL SELECT 'top_quantity', ROW_NUMBER() OVER (ORDER BY qty DESC, label), label, qty FROM p
  UNION ALL SELECT 'monthly_revenue', ROW_NUMBER() OVER (ORDER BY label), label, rev FROM m
  UNION ALL SELECT 'monthly_count', ROW_NUMBER() OVER (ORDER BY label), label, cnt FROM m
  UNION ALL SELECT 'monthly_mean', ROW_NUMBER() OVER (ORDER BY label), label, rev / cnt FROM m
  UNION ALL SELECT 'category', ROW_NUMBER() OVER (ORDER BY rev DESC, label), label, rev FROM c
  UNION ALL SELECT 'region', ROW_NUMBER() OVER (ORDER BY rev DESC, label), label, rev FROM r
  UNION ALL SELECT 'weekday', ROW_NUMBER() OVER (ORDER BY d), label, rev FROM w
  UNION ALL SELECT 'quarter', ROW_NUMBER() OVER (ORDER BY label), label, rev FROM q)
SELECT panel, CAST(position AS INT) AS position, label, value FROM pts
WHERE panel NOT IN ('top_revenue', 'top_quantity') OR position <= 10
