WITH monthly AS (
    SELECT division, product_line, month, sum(net) AS revenue, sum(quantity) AS units,
        if(units = 0, 0, revenue / units) AS price
    FROM product_lines
    WHERE division IS NOT NULL AND product_line IS NOT NULL
    GROUP BY division, product_line, month
), effects AS (
    SELECT now.month, (now.price - ifnull(was.price, 0)) * ifnull(was.units, 0) AS rate,
        (now.units - ifnull(was.units, 0)) * ifnull(was.price, 0) AS volume,
        now.revenue - ifnull(was.revenue, 0) - rate - volume AS mix
    FROM monthly AS now ASOF LEFT JOIN monthly AS was
        ON now.division = was.division AND now.product_line = was.product_line AND now.month > was.month
)
SELECT month, unnest([1, 2, 3]) AS position, unnest(['rate', 'volume', 'mix']) AS component,
    unnest([sum(rate), sum(volume), sum(mix)]) AS amount
FROM effects
GROUP BY month
