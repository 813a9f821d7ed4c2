WITH monthly AS (
    SELECT cost_center, month, ifnull(sum(budget_amount), 0) AS budget,
        ifnull(sum(actual_amount), 0) - budget AS variance
    FROM center_expenses
    WHERE month <= '2026-11-01'
    GROUP BY cost_center, month
), overruns AS (
    SELECT *, month - INTERVAL (row_number() OVER (PARTITION BY cost_center ORDER BY month)) MONTH AS episode
    FROM monthly
    WHERE sign(budget) * (variance - 0.02 * budget) > 0
), episodes AS (
    SELECT cost_center, min(month) AS first_month, max(month) AS last_month, count(*)::INT AS months,
        (count(*) FILTER (sign(budget) * (variance - 0.05 * budget) > 0))::INT AS red_months, sum(variance) AS overrun,
        last_month = '2026-11-01' AS is_open
    FROM overruns
    GROUP BY cost_center, episode
)
SELECT *, months = 1 AND NOT is_open AND (
    SELECT sign(sum(budget)) * (sum(variance) - 0.02 * sum(budget)) <= 0
    FROM monthly
    WHERE monthly.cost_center IS NOT DISTINCT FROM episodes.cost_center
        AND month BETWEEN first_month - INTERVAL 1 MONTH AND first_month + INTERVAL 1 MONTH
) AS is_timing
FROM episodes
