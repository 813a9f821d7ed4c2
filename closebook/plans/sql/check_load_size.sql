WITH days AS (
    SELECT table_name, _loaded_at::DATE AS day, count(*) AS loaded FROM fact_loads GROUP BY ALL
)
SELECT table_name, DATE '2026-12-09' AS load_date, ifnull(max(loaded) FILTER (day = '2026-12-09'), 0) AS row_count,
    arg_max(loaded, day) FILTER (day < '2026-12-09') AS prior_load_count,
    (row_count - prior_load_count) / prior_load_count AS deviation_pct
FROM days
GROUP BY table_name
HAVING row_count = 0 OR 10 * abs(row_count - prior_load_count) > prior_load_count
