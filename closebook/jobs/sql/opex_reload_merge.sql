SELECT DISTINCT ON (cost_center_id, expense_category, month)
    cost_center_id, expense_category, month, actual_amount, budget_amount, _loaded_at
FROM dated_expenses
ORDER BY _loaded_at DESC, actual_amount DESC NULLS LAST, budget_amount DESC NULLS LAST
