WITH sides AS (
    SELECT unnest(['mom', 'yoy']) AS comparison, division, product_line, month, true AS now, net, quantity
    FROM product_lines
    UNION ALL SELECT 'mom', division, product_line, (month + INTERVAL 1 MONTH)::DATE, false, net, quantity
    FROM product_lines
    UNION ALL SELECT 'yoy', division, product_line, (month + INTERVAL 1 YEAR)::DATE, false, net, quantity
    FROM product_lines
), paired AS (
    SELECT comparison, division, product_line, month,
        ifnull(sum(net) FILTER (now), 0) AS n1, ifnull(sum(quantity) FILTER (now), 0) AS u1,
        ifnull(sum(net) FILTER (NOT now), 0) AS n0, ifnull(sum(quantity) FILTER (NOT now), 0) AS u0,
        if(u1 = 0, 0, n1 / u1) AS p1, if(u0 = 0, 0, n0 / u0) AS p0
    FROM sides
    WHERE month <= '2026-11-01'
    GROUP BY comparison, division, product_line, month
)
SELECT comparison, division, product_line, month, n1 AS net_revenue, n0 AS net_revenue_pp,
    (p1 - p0) * u0 AS rate_effect, (u1 - u0) * p0 AS volume_effect, n1 - n0 - rate_effect - volume_effect AS mix_effect
FROM paired
