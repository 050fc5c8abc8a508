WITH v AS (SELECT * FROM sale_records WHERE revenue > 0), m AS (SELECT strftime(sale_date, '%Y-%m') AS ym, CAST(SUM(revenue) AS DOUBLE) AS rev FROM v WHERE sale_date IS NOT NULL GROUP BY 1),
n AS (SELECT rev, ROW_NUMBER() OVER (ORDER BY ym) AS up, ROW_NUMBER() OVER (ORDER BY ym DESC) AS down FROM m),
s AS (SELECT AVG(rev) FILTER (WHERE down <= 3) AS recent_avg,
             CASE WHEN COUNT(*) >= 6 THEN AVG(rev) FILTER (WHERE down > 3 AND down <= 6) ELSE AVG(rev) FILTER (WHERE up <= 3) END AS older_avg,
             COUNT(*) AS months FROM n)
SELECT recent_avg, older_avg,
       CASE WHEN months = 0 THEN 'stable' WHEN recent_avg > older_avg THEN 'increasing' ELSE 'decreasing' END AS trend,
       CASE WHEN older_avg > 0 THEN abs(recent_avg - older_avg) / older_avg * 100 ELSE 0.0 END AS trend_pct
FROM s
