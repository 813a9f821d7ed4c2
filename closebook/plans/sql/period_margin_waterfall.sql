WITH monthly AS (
    SELECT division, product_line, fiscal_year, fiscal_quarter, month, sum(net) AS revenue, sum(quantity) AS units,
        if(units = 0, 0, revenue / units) AS price
    FROM product_lines
    WHERE division IS NOT NULL AND product_line IS NOT NULL
    GROUP BY division, product_line, fiscal_year, fiscal_quarter, month
), effects AS (
    SELECT now.fiscal_year, now.fiscal_quarter, now.revenue - ifnull(was.revenue, 0) AS change,
        (now.price - ifnull(was.price, 0)) * ifnull(was.units, 0) AS rate,
        (now.units - ifnull(was.units, 0)) * ifnull(was.price, 0) AS volume,
        change - rate - volume AS mix
    FROM monthly AS now ASOF LEFT JOIN monthly AS was
        ON now.division = was.division AND now.product_line = was.product_line AND now.month > was.month
), totals AS (
    SELECT fiscal_year, period, ifnull(sum(change), 0) AS change, ifnull(sum(rate), 0) AS rate,
        ifnull(sum(volume), 0) AS volume, ifnull(sum(mix), 0) AS mix
    FROM (SELECT *, unnest(['Q' || fiscal_quarter, 'Full Year']) AS period FROM effects)
    GROUP BY fiscal_year, period
)
SELECT fiscal_year, period, unnest([1, 2, 3, 4]) AS position,
    unnest(['rate', 'volume', 'mix', 'unexplained']) AS component,
    unnest([rate, volume, mix, change - rate - volume - mix]) AS amount
FROM totals
