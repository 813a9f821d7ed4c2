SELECT department, sum(actual_amount) FILTER (fiscal_quarter = 2) AS actual,
    sum(budget_amount) FILTER (fiscal_quarter = 2) AS budget,
    sum(actual_amount) AS actual_ytd, sum(budget_amount) AS budget_ytd,
    ifnull(actual, 0) - ifnull(budget, 0) AS variance, (100 * variance) / nullif(100 * budget, 0) AS variance_pct,
    CASE WHEN variance_pct > 0.05 THEN -1 WHEN variance_pct > 0.02 THEN 0 ELSE 1 END AS status
FROM center_expenses
WHERE fiscal_year = 2027 AND fiscal_quarter <= 2
GROUP BY department
