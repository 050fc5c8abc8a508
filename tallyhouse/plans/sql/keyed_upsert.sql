WITH s AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY seq DESC) AS back FROM stock_events WHERE action = 'set')
SELECT product_id, max(quantity) FILTER (WHERE back = 1) AS quantity, min(seq) AS first_seq, max(seq) AS last_seq
FROM s GROUP BY product_id
