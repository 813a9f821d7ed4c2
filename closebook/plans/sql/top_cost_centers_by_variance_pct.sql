WITH monthly AS (
    SELECT month, cost_center, ifnull(sum(actual_amount), 0) AS actual, sum(budget_amount) AS budget,
        actual - budget AS variance, (100 * variance) / nullif(100 * budget, 0) AS variance_pct
    FROM center_expenses
    GROUP BY month, cost_center
)
SELECT month, (row_number() OVER (PARTITION BY month ORDER BY variance_pct DESC, cost_center))::INTEGER AS position,
    * EXCLUDE (month), CASE WHEN variance_pct > 0.05 THEN -1 WHEN variance_pct > 0.02 THEN 0 ELSE 1 END AS status
FROM monthly
WHERE budget <> 0
QUALIFY position <= 5
