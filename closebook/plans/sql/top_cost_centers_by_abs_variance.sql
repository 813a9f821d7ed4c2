WITH monthly AS (
    SELECT fiscal_year, cost_center, fiscal_month, ifnull(sum(actual_amount), 0) AS spent,
        ifnull(sum(budget_amount), 0) AS planned
    FROM center_expenses
    GROUP BY ALL
), yearly AS (
    SELECT fiscal_year, cost_center, sum(spent) AS actual, sum(planned) AS budget, actual - budget AS variance,
        (100 * variance) / nullif(100 * budget, 0) AS variance_pct,
        map(list(fiscal_month), list(spent - planned)) AS by_month
    FROM monthly
    GROUP BY fiscal_year, cost_center
)
SELECT fiscal_year,
    (row_number() OVER (PARTITION BY fiscal_year ORDER BY abs(variance) DESC, cost_center))::INTEGER AS position,
    cost_center, actual, budget, variance, variance_pct,
    [ifnull(by_month[number], 0) FOR number IN range(1, 13)] AS trend, ifnull(variance_pct > 0.05, false) AS is_bold
FROM yearly
QUALIFY position <= 10
