WITH monthly AS (
    SELECT division, product_line, month, sum(net) AS revenue, sum(cogs) AS cost, sum(quantity) AS units,
        if(units = 0, 0, revenue / units) AS price
    FROM product_lines
    WHERE division IS NOT NULL AND product_line IS NOT NULL
    GROUP BY division, product_line, month
)
SELECT now.division, now.product_line, now.month, now.revenue AS net_revenue, now.cost AS cogs,
    now.revenue - now.cost AS gross_profit, was.revenue AS net_revenue_pp, was.cost AS cogs_pp,
    ifnull(was.revenue, 0) - ifnull(was.cost, 0) AS gross_profit_pp,
    (now.price - ifnull(was.price, 0)) * ifnull(was.units, 0) AS rate_effect,
    (now.units - ifnull(was.units, 0)) * ifnull(was.price, 0) AS volume_effect,
    now.revenue - ifnull(was.revenue, 0) - rate_effect - volume_effect AS mix_effect
FROM monthly AS now ASOF LEFT JOIN monthly AS was
    ON now.division = was.division AND now.product_line = was.product_line AND now.month > was.month
