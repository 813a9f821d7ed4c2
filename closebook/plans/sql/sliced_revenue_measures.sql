WITH figures AS (
    SELECT division, sum(net) FILTER (month BETWEEN '2026-10-01' AND '2026-12-01') AS net_revenue,
        sum(cogs) FILTER (month BETWEEN '2026-10-01' AND '2026-12-01') AS cogs,
        sum(net) FILTER (month BETWEEN '2025-10-01' AND '2025-12-01') AS net_revenue_py,
        sum(net) FILTER (month BETWEEN '2026-07-01' AND '2026-12-01') AS net_revenue_ytd,
        sum(net) FILTER (month BETWEEN '2026-01-01' AND '2026-12-01') AS net_revenue_r12m
    FROM sliced_lines
    GROUP BY division
)
SELECT division, net_revenue, cogs, (net_revenue - ifnull(cogs, 0)) / nullif(net_revenue, 0) AS gross_margin_pct,
    net_revenue_py, (ifnull(net_revenue, 0) - net_revenue_py) / nullif(net_revenue_py, 0) AS yoy_pct,
    net_revenue_ytd, net_revenue_r12m
FROM figures
