SELECT cost_center, month, sum(actual_amount) AS actual, sum(budget_amount) AS budget,
    ifnull(actual, 0) - ifnull(budget, 0) AS variance, (100 * variance) / nullif(100 * budget, 0) AS variance_pct,
    sum(sum(actual_amount)) OVER fiscal AS actual_ytd, sum(sum(budget_amount)) OVER fiscal AS budget_ytd,
    CASE WHEN variance_pct > 0.05 THEN -1 WHEN variance_pct > 0.02 THEN 0 ELSE 1 END AS status
FROM center_expenses
GROUP BY cost_center, fiscal_year, month
WINDOW fiscal AS (PARTITION BY cost_center, fiscal_year ORDER BY month)
