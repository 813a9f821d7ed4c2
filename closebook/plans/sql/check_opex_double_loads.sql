SELECT cost_center_id, expense_category, month, count(*) AS occurrences, sum(actual_amount) AS actual_total,
    min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at
FROM dated_expenses
GROUP BY ALL
HAVING occurrences > 1
