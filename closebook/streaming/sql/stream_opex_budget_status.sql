WITH cells AS (
    SELECT DISTINCT ON (cost_center_id, expense_category, month) *
    FROM center_expenses
    ORDER BY _loaded_at DESC, actual_amount DESC NULLS LAST, budget_amount DESC NULLS LAST
)
SELECT cost_center_id, month, ifnull(sum(actual_amount), 0) AS actual, ifnull(sum(budget_amount), 0) AS budget,
    (100 * (actual - budget)) / nullif(100 * budget, 0) AS variance_pct, if(variance_pct > 0.05, -1, 0) AS status
FROM cells
GROUP BY cost_center_id, month
HAVING variance_pct > 0.02
