WITH days AS (
    SELECT table_name, _loaded_at::DATE AS day, count(*) AS loaded FROM fact_loads GROUP BY ALL
), shown AS (
    SELECT table_name, unnest(generate_series(DATE '2026-11-10', DATE '2026-12-09', INTERVAL 1 DAY))::DATE AS load_date
    FROM (SELECT DISTINCT table_name FROM days)
)
SELECT table_name, load_date, ifnull(max(loaded) FILTER (day = load_date), 0) AS row_count,
    arg_max(loaded, day) FILTER (day < load_date) AS prior_load_count,
    (row_count - prior_load_count) / prior_load_count AS deviation_pct,
    row_count = 0 OR ifnull(10 * abs(row_count - prior_load_count) > prior_load_count, false) AS flagged
FROM shown JOIN days USING (table_name)
GROUP BY table_name, load_date
