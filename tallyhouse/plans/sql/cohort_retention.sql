WITH v AS (SELECT customer_id, date_trunc('month', sale_date) AS month, revenue FROM sale_records WHERE revenue > 0 AND customer_id IS NOT NULL AND sale_date IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort FROM v GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / any_value(cohort_size) * 100 AS retention_pct, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM v JOIN f USING (customer_id) JOIN s USING (cohort) GROUP BY cohort, month
