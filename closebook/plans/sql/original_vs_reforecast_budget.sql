WITH cells AS (
    SELECT department, month, first(amount ORDER BY version_no, plan_line_id DESC) AS original,
        first(amount ORDER BY version_no DESC, plan_line_id DESC) AS latest
    FROM approved_plans JOIN dim_cost_center USING (cost_center_id)
    WHERE plan_kind = 'opex'
    GROUP BY department, cost_center_id, expense_category, month
), spending AS (
    SELECT department, month, sum(actual_amount) AS spent FROM center_expenses GROUP BY ALL
)
SELECT cells.department, cells.month, ifnull(any_value(spent), 0) AS actual, sum(original) AS original_budget,
    sum(latest) AS latest_budget, actual - original_budget AS variance_to_original,
    actual - latest_budget AS variance_to_latest, latest_budget - original_budget AS reforecast_change
FROM cells LEFT JOIN spending ON spending.department IS NOT DISTINCT FROM cells.department
    AND spending.month = cells.month
GROUP BY cells.department, cells.month
