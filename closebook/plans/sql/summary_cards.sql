WITH figures AS (
    SELECT ifnull(sum(net) FILTER (month = '2026-11-01'), 0) AS net_revenue,
        ifnull(sum(net) FILTER (month = '2025-11-01'), 0) AS net_revenue_py,
        ifnull(sum(net) FILTER (month BETWEEN '2026-07-01' AND '2026-11-01'), 0) AS net_revenue_ytd,
        ifnull(sum(net) FILTER (month BETWEEN '2025-12-01' AND '2026-11-01'), 0) AS net_revenue_r12m,
        net_revenue - ifnull(sum(cogs) FILTER (month = '2026-11-01'), 0) AS gross_profit,
        net_revenue_py - ifnull(sum(cogs) FILTER (month = '2025-11-01'), 0) AS gross_profit_py,
        (SELECT ifnull(sum(actual_amount), 0) FROM center_expenses WHERE month = '2026-11-01') AS actual,
        (SELECT ifnull(sum(budget_amount), 0) FROM center_expenses WHERE month = '2026-11-01') AS budget
    FROM product_lines
)
SELECT net_revenue, net_revenue_py, (net_revenue - net_revenue_py) / nullif(net_revenue_py, 0) AS yoy_pct,
    net_revenue_ytd, net_revenue_r12m, gross_profit, gross_profit / nullif(net_revenue, 0) AS gross_margin_pct,
    100 * (gross_margin_pct - gross_profit_py / nullif(net_revenue_py, 0)) AS margin_change_pp,
    actual - budget AS opex_variance,
    CASE WHEN sign(budget) * opex_variance > 0.05 * abs(budget) THEN -1
         WHEN sign(budget) * opex_variance > 0.02 * abs(budget) THEN 0 ELSE 1 END AS opex_status
FROM figures
