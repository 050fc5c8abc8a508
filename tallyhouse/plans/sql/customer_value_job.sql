WITH v AS (SELECT * FROM sale_records WHERE revenue > 0),
c AS (SELECT customer_id, min(sale_date) AS first_sale, max(sale_date) AS last_sale, count(*) AS sales, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
             CAST(date_diff('day', max(sale_date), (SELECT max(sale_date) FROM v)) AS INTEGER) AS recency_days
      FROM v WHERE customer_id IS NOT NULL GROUP BY customer_id),
w AS (SELECT *, count(*) OVER () AS n,
             rank() OVER (ORDER BY recency_days DESC NULLS FIRST) - 1 AS r, rank() OVER (ORDER BY sales) - 1 AS f, rank() OVER (ORDER BY revenue) - 1 AS m FROM c)
SELECT customer_id, first_sale, last_sale, sales, revenue, recency_days,
       CAST(1 + 5 * r // n AS INTEGER) AS recency_score, CAST(1 + 5 * f // n AS INTEGER) AS frequency_score, CAST(1 + 5 * m // n AS INTEGER) AS revenue_score
FROM w
