WITH rated AS (
    SELECT division, line.month, net, if(currency_code = 'USD', 1, now.mean_rate) AS rate,
        if(currency_code = 'USD', 1, coalesce(was.mean_rate, rate)) AS prior_rate
    FROM currency_lines AS line
    LEFT JOIN mean_rates AS now ON now.pair = line.pair AND now.month = line.month
    LEFT JOIN mean_rates AS was ON was.pair = line.pair AND was.month = line.month - INTERVAL 1 YEAR
), monthly AS (
    SELECT division, month, ifnull(sum(net * rate), 0) AS net_usd,
        ifnull(sum(net * prior_rate) FILTER (rate IS NOT NULL), 0) AS net_constant,
        count(*) FILTER (rate IS NULL) AS unconverted_lines
    FROM rated
    GROUP BY ALL
)
SELECT now.division, now.month, now.net_usd, now.net_constant, now.net_usd - now.net_constant AS fx_impact,
    ifnull(was.net_usd, 0) AS net_usd_py, now.net_usd / nullif(was.net_usd, 0) - 1 AS reported_growth,
    now.net_constant / nullif(was.net_usd, 0) - 1 AS constant_growth, now.unconverted_lines
FROM monthly AS now
LEFT JOIN monthly AS was ON was.division IS NOT DISTINCT FROM now.division AND was.month = now.month - INTERVAL 1 YEAR
