WITH sales AS (
    SELECT currency_code, pair, month, count(*) AS line_count, ifnull(sum(net), 0) AS net_revenue_local
    FROM currency_lines
    WHERE currency_code <> 'USD'
    GROUP BY ALL
), days AS (
    SELECT currency_pair AS pair, date_trunc('month', rate_date)::DATE AS month, rate_date,
        count(DISTINCT rate) AS rates
    FROM fact_fx_rates
    WHERE rate IS NOT NULL
    GROUP BY ALL
)
SELECT currency_code, month, line_count, net_revenue_local,
    (SELECT count(*) FROM days WHERE days.pair = sales.pair AND days.month = sales.month) AS rated_days,
    (SELECT count(*) FROM days WHERE days.pair = sales.pair AND days.month = sales.month AND rates > 1)
        AS conflicting_days,
    mean_rate,
    EXISTS (FROM days WHERE days.pair = sales.pair AND days.month = sales.month - INTERVAL 1 YEAR) AS has_prior_year
FROM sales LEFT JOIN mean_rates USING (pair, month)
