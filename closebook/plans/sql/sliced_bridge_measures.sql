WITH monthly AS (
    SELECT division, product_line, month, sum(net) AS revenue, sum(quantity) AS units,
        if(units = 0, 0, revenue / units) AS price
    FROM sliced_lines
    GROUP BY division, product_line, month
), effects AS (
    SELECT now.division, ifnull(now.revenue, 0) - ifnull(was.revenue, 0) AS change,
        (now.price - ifnull(was.price, 0)) * ifnull(was.units, 0) AS rate,
        (now.units - ifnull(was.units, 0)) * ifnull(was.price, 0) AS volume,
        now.revenue - ifnull(was.revenue, 0) - rate - volume AS mix
    FROM monthly AS now ASOF LEFT JOIN monthly AS was
        ON now.division = was.division AND now.product_line = was.product_line AND now.month > was.month
    WHERE now.month BETWEEN '2026-10-01' AND '2026-12-01'
)
SELECT division, sum(change) AS revenue_change, sum(rate) AS rate_effect, sum(volume) AS volume_effect,
    sum(mix) AS mix_effect, sum(change - ifnull(rate, 0) - ifnull(volume, 0) - ifnull(mix, 0)) AS unexplained
FROM effects
GROUP BY division
