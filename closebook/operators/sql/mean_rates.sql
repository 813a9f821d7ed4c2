-- Each pair's mean rate in every month in which it has a dated row.
SELECT currency_pair AS pair, date_trunc('month', rate_date)::DATE AS month, avg(rate) AS mean_rate
FROM fact_fx_rates
WHERE rate_date IS NOT NULL
GROUP BY ALL
