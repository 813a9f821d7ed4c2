WITH closes AS (
    SELECT DISTINCT division, fiscal_year, month, month + INTERVAL '1 month 9 days' AS closed_at
    FROM product_lines
    WHERE month <= '2026-11-01' AND _loaded_at < closed_at
), figures AS (
    SELECT c.division, c.month, sum(net) FILTER (line.month = c.month) AS net_revenue,
        sum(cogs) FILTER (line.month = c.month) AS cogs,
        sum(net) FILTER (line.fiscal_year = c.fiscal_year) AS net_revenue_ytd,
        sum(net) FILTER (line.month > c.month - INTERVAL 1 YEAR) AS net_revenue_r12m,
        sum(net) FILTER (line.month = c.month - INTERVAL 1 YEAR) AS net_revenue_py
    FROM closes AS c JOIN product_lines AS line
        ON line.division IS NOT DISTINCT FROM c.division AND line.month <= c.month AND line._loaded_at < c.closed_at
    GROUP BY c.division, c.month
)
SELECT division, month, net_revenue, cogs,
    if(net_revenue = 0, 0, (net_revenue - cogs) / net_revenue) AS gross_margin_pct,
    net_revenue_ytd, net_revenue_r12m, net_revenue_py
FROM figures
