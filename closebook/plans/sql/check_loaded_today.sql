SELECT table_name, count(*) FILTER (_loaded_at >= '2026-12-09') AS current_count,
    count(*) FILTER (_loaded_at < '2026-12-09') AS prior_count
FROM fact_loads
GROUP BY table_name
HAVING current_count = 0
