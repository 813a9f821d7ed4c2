WITH monthly AS (
    SELECT month, division, ifnull(sum(net), 0) AS net FROM product_lines GROUP BY month, division
)
SELECT now.month, now.division, now.net AS net_revenue, ifnull(was.net, 0) AS net_revenue_py,
    (row_number() OVER (PARTITION BY now.month ORDER BY now.net DESC, now.division))::INTEGER AS position,
    now.net / nullif(sum(now.net) OVER (PARTITION BY now.month), 0) AS share
FROM monthly AS now
LEFT JOIN monthly AS was ON was.division IS NOT DISTINCT FROM now.division AND was.month = now.month - INTERVAL 1 YEAR
