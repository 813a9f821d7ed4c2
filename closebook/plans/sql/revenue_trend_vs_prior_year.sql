WITH shown AS (
    SELECT unnest(generate_series(DATE '2025-11-01', DATE '2026-11-01', INTERVAL 1 MONTH))::DATE AS month
), monthly AS (
    SELECT month, sum(net) AS net FROM product_lines GROUP BY month
)
SELECT shown.month, now.net AS net_revenue, was.net AS net_revenue_py,
    (ifnull(now.net, 0) - was.net) / nullif(was.net, 0) AS yoy_pct
FROM shown
LEFT JOIN monthly AS now ON now.month = shown.month
LEFT JOIN monthly AS was ON was.month = shown.month - INTERVAL 1 YEAR
