WITH trailing_year AS (
    SELECT * FROM product_lines WHERE month BETWEEN '2025-12-01' AND '2026-11-01'
), places AS (
    SELECT division, least(row_number() OVER (ORDER BY ifnull(sum(net), 0) DESC, division), 6)::INTEGER AS position
    FROM trailing_year
    GROUP BY division
)
SELECT position, if(position = 6, 'Other', places.division) AS label, month, ifnull(sum(net), 0) AS net_revenue,
    ifnull(sum(cogs), 0) AS cogs, (net_revenue - ifnull(sum(cogs), 0)) / nullif(net_revenue, 0) AS gross_margin_pct
FROM trailing_year JOIN places ON places.division IS NOT DISTINCT FROM trailing_year.division
GROUP BY 1, 2, 3
