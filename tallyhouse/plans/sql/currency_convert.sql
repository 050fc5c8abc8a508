SELECT sale_id, revenue,
       CAST(round(revenue * CAST(83.2 AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS revenue_inr,
       CAST(round(CAST(round(revenue * CAST(83.2 AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) / CAST(83.2 AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS back_usd
FROM sale_records
