WITH levels AS (
    SELECT 'cost_center' AS level, function_area, department, cost_center, month, actual_amount, budget_amount
    FROM center_expenses
    UNION ALL SELECT 'department', function_area, department, NULL, month, actual_amount, budget_amount
    FROM center_expenses
    UNION ALL SELECT 'function_area', function_area, NULL, NULL, month, actual_amount, budget_amount
    FROM center_expenses
    UNION ALL SELECT 'total', NULL, NULL, NULL, month, actual_amount, budget_amount FROM center_expenses
)
SELECT month, level, function_area, department, cost_center, sum(actual_amount) AS actual, sum(budget_amount) AS budget,
    ifnull(actual, 0) - ifnull(budget, 0) AS variance, variance / nullif(budget, 0) AS variance_pct
FROM levels
GROUP BY month, level, function_area, department, cost_center
