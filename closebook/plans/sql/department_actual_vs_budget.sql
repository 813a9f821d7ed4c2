WITH yearly AS (
    SELECT fiscal_year, department, sum(actual_amount) AS actual, sum(budget_amount) AS budget,
        ifnull(actual, 0) - ifnull(budget, 0) AS variance, variance / nullif(budget, 0) AS variance_pct
    FROM center_expenses
    WHERE expense_category IS DISTINCT FROM 'Restructuring'
    GROUP BY fiscal_year, department
)
SELECT *, (row_number() OVER (PARTITION BY fiscal_year ORDER BY variance DESC, department))::INTEGER AS position
FROM yearly
