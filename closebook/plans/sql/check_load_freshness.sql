SELECT table_name, max(_loaded_at) AS last_refresh,
    date_diff('hour', date_trunc('hour', last_refresh), TIMESTAMP '2026-12-09 06:00:00') AS hours_since_refresh
FROM fact_loads
GROUP BY table_name
HAVING hours_since_refresh > 18
