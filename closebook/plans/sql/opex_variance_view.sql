SELECT cost_center, department, function_area, expense_category, month, fiscal_year, fiscal_quarter,
    sum(actual_amount) AS actual_opex, sum(budget_amount) AS budget_opex,
    actual_opex - budget_opex AS opex_variance, opex_variance / nullif(budget_opex, 0) AS opex_variance_pct,
    sum(sum(actual_amount)) OVER (fiscal ROWS UNBOUNDED PRECEDING) AS actual_opex_ytd,
    sum(sum(budget_amount)) OVER (fiscal ROWS UNBOUNDED PRECEDING) AS budget_opex_ytd,
    lag(sum(actual_amount), 12) OVER series AS actual_opex_py,
    avg(sum(actual_amount)) OVER (series ROWS 2 PRECEDING) AS actual_opex_3m_avg
FROM center_expenses
GROUP BY cost_center, department, function_area, expense_category, month, fiscal_year, fiscal_quarter
WINDOW series AS (PARTITION BY cost_center, expense_category ORDER BY month, department, function_area),
    fiscal AS (PARTITION BY cost_center, expense_category, fiscal_year ORDER BY month, department, function_area)
