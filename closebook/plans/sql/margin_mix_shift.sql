WITH lines AS (
    SELECT division, product_line, month, ifnull(sum(net), 0) AS revenue, revenue - ifnull(sum(cogs), 0) AS profit,
        profit / nullif(revenue, 0) AS margin
    FROM product_lines
    GROUP BY division, product_line, month
), divisions AS (
    SELECT division, month, sum(revenue) AS total, sum(profit) / nullif(total, 0) AS margin
    FROM lines
    GROUP BY division, month
), moved AS (
    SELECT now.division, now.month, sum((now.margin - was.margin) * was.revenue) AS profit
    FROM lines AS now JOIN lines AS was ON was.month = now.month - INTERVAL 1 YEAR
        AND was.division IS NOT DISTINCT FROM now.division AND was.product_line IS NOT DISTINCT FROM now.product_line
    GROUP BY ALL
)
SELECT now.division, now.month, now.margin AS gross_margin_pct, was.margin AS gross_margin_pct_py,
    100 * (now.margin - was.margin) AS margin_change_pp, 100 * ifnull(moved.profit, 0) / was.total AS line_margin_pp,
    margin_change_pp - line_margin_pp AS mix_pp
FROM divisions AS now
JOIN divisions AS was ON was.division IS NOT DISTINCT FROM now.division AND was.month = now.month - INTERVAL 1 YEAR
LEFT JOIN moved ON moved.division IS NOT DISTINCT FROM now.division AND moved.month = now.month
WHERE now.total <> 0 AND was.total <> 0
