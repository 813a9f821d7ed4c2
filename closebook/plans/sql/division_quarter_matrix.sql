WITH yearly AS (
    SELECT fiscal_year, division, sum(net) FILTER (fiscal_quarter = 1) AS q1,
        sum(net) FILTER (fiscal_quarter = 2) AS q2,
        sum(net) FILTER (fiscal_quarter = 3) AS q3, sum(net) FILTER (fiscal_quarter = 4) AS q4, sum(net) AS total,
        map(list(fiscal_month), list(net)) AS by_month
    FROM (SELECT fiscal_year, division, fiscal_quarter, fiscal_month, sum(net) AS net FROM product_lines GROUP BY ALL)
    GROUP BY fiscal_year, division
)
SELECT * EXCLUDE (by_month), [ifnull(by_month[number], 0) FOR number IN range(1, 13)] AS monthly_trend FROM yearly
