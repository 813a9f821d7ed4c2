WITH loaded AS (
    SELECT cost_center_id, expense_category, month, sum(actual_amount) AS actual_amount,
        sum(budget_amount) AS previous_budget
    FROM dated_expenses
    GROUP BY ALL
), winners AS (
    SELECT DISTINCT ON (cost_center_id, expense_category, month) cost_center_id, expense_category, month, version_no,
        amount
    FROM approved_plans
    WHERE plan_kind = 'opex'
    ORDER BY version_no DESC, plan_line_id DESC
)
SELECT coalesce(l.cost_center_id, w.cost_center_id) AS cost_center_id,
    coalesce(l.expense_category, w.expense_category) AS expense_category, coalesce(l.month, w.month) AS month,
    actual_amount, previous_budget, coalesce(amount, previous_budget) AS budget_amount, version_no,
    CASE WHEN l.month IS NULL THEN 'inserted'
         WHEN w.month IS NOT NULL AND (previous_budget IS NULL OR previous_budget <> amount) THEN 'updated'
         ELSE 'unchanged' END AS action
FROM loaded AS l FULL JOIN winners AS w
    ON l.cost_center_id IS NOT DISTINCT FROM w.cost_center_id
    AND l.expense_category IS NOT DISTINCT FROM w.expense_category AND l.month = w.month
