WITH due AS (
    SELECT cost_center_id, cost_center_name,
        unnest(generate_series(DATE '2026-07-01', DATE '2026-12-01', INTERVAL 1 MONTH))::DATE AS month
    FROM dim_cost_center
), monthly AS (
    SELECT cost_center_id, cost_center_name, month, count(budget_amount) > 0 AS budgeted, sum(actual_amount) AS spent
    FROM due LEFT JOIN dated_expenses USING (cost_center_id, month)
    GROUP BY ALL
)
SELECT cost_center_id, cost_center_name, (6 - count(*))::INTEGER AS months_with_budget,
    list(month ORDER BY month) AS missing_months, ifnull(sum(spent), 0) AS unbudgeted_actual
FROM monthly
WHERE NOT budgeted
GROUP BY cost_center_id, cost_center_name
