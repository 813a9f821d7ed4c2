SELECT ifnull(sum(net), 0) AS net_revenue, ifnull(sum(cogs), 0) AS cogs,
    net_revenue - ifnull(sum(cogs), 0) AS gross_profit, gross_profit / nullif(net_revenue, 0) AS gross_margin_pct
FROM product_lines
WHERE month = '2026-11-01'
