WITH sides AS (
    SELECT division, product_line, fiscal_year, fiscal_quarter, true AS now, net, quantity FROM product_lines
    UNION ALL SELECT division, product_line, fiscal_year + 1, fiscal_quarter, false, net, quantity FROM product_lines
), paired AS (
    SELECT division, fiscal_year, fiscal_quarter,
        ifnull(sum(net) FILTER (now), 0) AS n1, ifnull(sum(quantity) FILTER (now), 0) AS u1,
        ifnull(sum(net) FILTER (NOT now), 0) AS n0, ifnull(sum(quantity) FILTER (NOT now), 0) AS u0,
        if(u1 = 0, 0, n1 / u1) AS p1, if(u0 = 0, 0, n0 / u0) AS p0
    FROM sides
    WHERE (fiscal_year, fiscal_quarter) <= (2027, 1)
    GROUP BY division, product_line, fiscal_year, fiscal_quarter
)
SELECT division, fiscal_year, fiscal_quarter, sum(n1) AS net_revenue, sum(n0) AS net_revenue_py,
    sum((p1 - p0) * u0) AS rate_effect, sum((u1 - u0) * p0) AS volume_effect,
    sum(n1 - n0) - rate_effect - volume_effect AS mix_effect
FROM paired
GROUP BY division, fiscal_year, fiscal_quarter
