WITH monthly AS (
    SELECT month, channel, sum(net) AS net FROM product_lines LEFT JOIN dim_customer USING (customer_id) GROUP BY ALL
)
SELECT now.month, now.channel, now.net AS net_revenue, was.net AS net_revenue_py,
    (ifnull(now.net, 0) - was.net) / nullif(was.net, 0) AS yoy_pct
FROM monthly AS now
LEFT JOIN monthly AS was ON was.channel IS NOT DISTINCT FROM now.channel AND was.month = now.month - INTERVAL 1 YEAR
