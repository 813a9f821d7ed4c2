WITH rates AS (
    SELECT *, lag(mean_rate, 12) OVER (PARTITION BY pair ORDER BY month) AS prior_rate FROM mean_rates
), converted AS (
    SELECT division, net * if(currency_code = 'USD', 1, mean_rate) AS usd,
        net * if(currency_code = 'USD', 1, ifnull(prior_rate, mean_rate)) AS constant,
        if(currency_code = 'USD', 1, mean_rate) IS NULL AS lacks_rate
    FROM sliced_lines AS lines JOIN dim_currency USING (currency_id)
    LEFT JOIN rates ON pair = currency_code || '/USD' AND rates.month = lines.month
    WHERE fiscal_year = 2027 AND fiscal_quarter = 2
)
SELECT division, sum(usd) AS net_revenue_usd, sum(constant) FILTER (usd IS NOT NULL) AS net_revenue_constant_currency,
    sum(usd - constant) AS fx_impact, count(*) FILTER (lacks_rate) AS unconverted_lines
FROM converted
GROUP BY division
