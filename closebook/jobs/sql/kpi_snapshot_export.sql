WITH revenue AS (
    SELECT division, region, product_line, therapeutic_class, month, sum(net) AS net_revenue, sum(cogs) AS cogs,
        if(sum(net) = 0, 0, (sum(net) - sum(cogs)) / sum(net)) AS gross_margin_pct,
        sum(sum(net)) OVER (fiscal ROWS UNBOUNDED PRECEDING) AS net_revenue_ytd,
        sum(sum(net)) OVER (series ROWS 11 PRECEDING) AS net_revenue_r12m,
        lag(sum(net), 12) OVER series AS net_revenue_py
    FROM product_lines
    GROUP BY division, region, product_line, therapeutic_class, fiscal_year, month
    WINDOW series AS (PARTITION BY division, product_line ORDER BY month, region, therapeutic_class),
        fiscal AS (PARTITION BY division, product_line, fiscal_year ORDER BY month, region, therapeutic_class)
), spending AS (
    SELECT month, sum(actual_amount) AS actual_opex_total, sum(budget_amount) AS budget_opex_total
    FROM center_expenses
    GROUP BY month
)
SELECT *, actual_opex_total - budget_opex_total AS opex_variance, TIMESTAMP '2026-12-09 06:00:00' AS snapshot_timestamp
FROM revenue LEFT JOIN spending USING (month)
WHERE month = '2026-11-01'
