WITH levels AS (
    SELECT 'product' AS level, therapeutic_class, product_line, product_id, fiscal_year, net, cogs, quantity
    FROM product_lines
    UNION ALL SELECT 'line', therapeutic_class, product_line, NULL, fiscal_year, net, cogs, quantity FROM product_lines
    UNION ALL SELECT 'class', therapeutic_class, NULL, NULL, fiscal_year, net, cogs, quantity FROM product_lines
    UNION ALL SELECT 'total', NULL, NULL, NULL, fiscal_year, net, cogs, quantity FROM product_lines
)
SELECT fiscal_year, level, therapeutic_class, product_line, product_id, sum(net) AS net_revenue, sum(cogs) AS cogs,
    sum(quantity)::BIGINT AS units_sold, ifnull(sum(net), 0) - ifnull(sum(cogs), 0) AS gross_profit,
    gross_profit / nullif(net_revenue, 0) AS gross_margin_pct
FROM levels
GROUP BY fiscal_year, level, therapeutic_class, product_line, product_id
