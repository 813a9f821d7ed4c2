WITH monthly AS (
    SELECT division, fiscal_year, fiscal_quarter, month, sum(net) AS net FROM product_lines GROUP BY ALL
), shown AS (
    SELECT division, unnest(generate_series(DATE '2024-01-01', DATE '2026-12-01', INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT DISTINCT division FROM monthly)
)
SELECT shown.division, shown.month,
    sum(net) FILTER (m.month = shown.month) AS net_revenue,
    sum(net) FILTER (m.fiscal_year = d.fiscal_year AND m.fiscal_quarter = d.fiscal_quarter) AS net_revenue_qtd,
    sum(net) FILTER (m.fiscal_year = d.fiscal_year) AS net_revenue_ytd,
    sum(net) FILTER (m.month > shown.month - INTERVAL 1 YEAR) AS net_revenue_r12m,
    sum(net) FILTER (m.month = shown.month - INTERVAL 1 YEAR) AS net_revenue_py,
    (100 * (ifnull(net_revenue, 0) - net_revenue_py)) / nullif(100 * net_revenue_py, 0) AS yoy_pct,
    CASE WHEN yoy_pct >= 0 THEN 1 WHEN yoy_pct < -0.1 THEN -1 ELSE 0 END AS trend_status
FROM shown
JOIN dim_date AS d ON d.calendar_date = shown.month
LEFT JOIN monthly AS m ON m.division IS NOT DISTINCT FROM shown.division AND m.month <= shown.month
GROUP BY shown.division, shown.month
