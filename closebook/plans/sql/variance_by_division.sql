WITH moves AS (
    SELECT currency_id,
        max(mean_rate) FILTER (month = '2026-11-01') - max(mean_rate) FILTER (month = '2025-11-01') AS move
    FROM dim_currency JOIN mean_rates ON pair = currency_code || '/USD'
    GROUP BY currency_id
), sides AS (
    SELECT *, month = '2026-11-01' AS now
    FROM product_lines LEFT JOIN moves USING (currency_id)
    WHERE month IN ('2026-11-01', '2025-11-01')
), paired AS (
    SELECT division, ifnull(sum(net) FILTER (now), 0) AS n1, ifnull(sum(quantity) FILTER (now), 0) AS u1,
        ifnull(sum(net) FILTER (NOT now), 0) AS n0, ifnull(sum(quantity) FILTER (NOT now), 0) AS u0,
        if(u1 = 0, 0, n1 / u1) AS p1, if(u0 = 0, 0, n0 / u0) AS p0, ifnull(sum(net * move) FILTER (now), 0) AS exchange,
        ifnull(sum(return_amount) FILTER (now), 0) - ifnull(sum(return_amount) FILTER (NOT now), 0) AS returned
    FROM sides
    GROUP BY division, product_line
)
SELECT division, sum((p1 - p0) * u0) AS rate, sum((u1 - u0) * p0) AS volume, sum(n1 - n0) - rate - volume AS mix,
    sum(exchange) AS fx, sum(returned) AS returns, -(fx + sum(returned)) AS reconciling_difference,
    sum(n1 - n0) AS total_variance
FROM paired
GROUP BY division
