WITH selections AS (
    SELECT 'division' AS selection_type, division AS selection, month, net, quantity FROM product_lines
    UNION ALL
    SELECT 'product_line', product_line, month, net, quantity FROM product_lines
)
SELECT selection_type, selection, month, sum(net) AS net_revenue, sum(quantity)::BIGINT AS units_sold,
    if(units_sold = 0, 0, net_revenue / units_sold) AS avg_price
FROM selections
GROUP BY selection_type, selection, month
