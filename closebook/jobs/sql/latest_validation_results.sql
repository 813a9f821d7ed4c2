WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2026-11-10 06:00:00', TIMESTAMP '2026-12-09 06:00:00', INTERVAL 1 DAY))
        AS run_time
), results AS (
    SELECT run_time, count(*) FILTER (_loaded_at >= run_time::DATE) > 0 AS loaded_today,
        count(transaction_id) = count(d.division_id) AS orphan_division,
        count(transaction_id) = count(p.product_id) AS orphan_product,
        count(transaction_id) = count(gross_amount + return_amount + adjustment_amount) AS null_amounts,
        count(transaction_id) = count(DISTINCT transaction_id) AS duplicates,
        ifnull(date_trunc('hour', max(_loaded_at)) + INTERVAL 18 HOUR >= run_time, true) AS freshness
    FROM runs
    LEFT JOIN fact_revenue AS f ON _loaded_at <= run_time
    LEFT JOIN dim_division AS d ON d.division_id = f.division_id
    LEFT JOIN dim_product AS p ON p.product_id = f.product_id
    GROUP BY run_time
)
SELECT name AS check_name, if(arg_max(value, run_time), 'pass', 'fail') AS status,
    count(*) FILTER (NOT value) AS failed_runs,
    max(run_time::DATE) FILTER (NOT value) AS last_failed
FROM (UNPIVOT results ON * EXCLUDE (run_time))
GROUP BY name
