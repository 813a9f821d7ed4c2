WITH days AS (
    SELECT currency_pair, rate_date, avg(rate) AS day_rate
    FROM fact_fx_rates
    WHERE rate IS NOT NULL AND rate_date IS NOT NULL
    GROUP BY ALL
), rated AS (
    SELECT division, currency_code, month, net, if(currency_code = 'USD', 1, day_rate) AS daily,
        if(currency_code = 'USD', 1, mean_rate) AS monthly
    FROM currency_lines
    LEFT JOIN mean_rates USING (pair, month)
    ASOF LEFT JOIN days ON pair = currency_pair AND calendar_date >= rate_date
)
SELECT division, currency_code, month, sum(net * daily) AS usd_daily, sum(net * monthly) AS usd_monthly,
    count(*) FILTER (daily IS NULL) AS unrated_lines
FROM rated
GROUP BY ALL
