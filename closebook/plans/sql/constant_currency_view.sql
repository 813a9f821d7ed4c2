WITH rates AS (
    SELECT *, lag(mean_rate, 12) OVER (PARTITION BY pair ORDER BY month) AS prior_rate FROM mean_rates
)
SELECT division, month, currency_code, sum(net) AS net_revenue_local,
    net_revenue_local * any_value(mean_rate) AS net_revenue_usd,
    net_revenue_local * any_value(prior_rate) AS net_revenue_constant_currency,
    net_revenue_usd - coalesce(net_revenue_constant_currency, net_revenue_usd) AS fx_impact
FROM currency_lines LEFT JOIN rates USING (pair, month)
GROUP BY division, month, currency_code
