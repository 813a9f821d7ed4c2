WITH cells AS (
    SELECT fiscal_year, cost_center, calendar_month AS m,
        (100 * (ifnull(sum(actual_amount), 0) - sum(budget_amount))) / nullif(100 * sum(budget_amount), 0) AS pct
    FROM center_expenses
    GROUP BY ALL
)
SELECT fiscal_year, cost_center,
    max(pct) FILTER (m = 7) AS pct_jul, max(pct) FILTER (m = 8) AS pct_aug, max(pct) FILTER (m = 9) AS pct_sep,
    max(pct) FILTER (m = 10) AS pct_oct, max(pct) FILTER (m = 11) AS pct_nov, max(pct) FILTER (m = 12) AS pct_dec,
    max(pct) FILTER (m = 1) AS pct_jan, max(pct) FILTER (m = 2) AS pct_feb, max(pct) FILTER (m = 3) AS pct_mar,
    max(pct) FILTER (m = 4) AS pct_apr, max(pct) FILTER (m = 5) AS pct_may, max(pct) FILTER (m = 6) AS pct_jun,
    (count(*) FILTER (pct > 0.05))::INTEGER AS red_months
FROM cells
GROUP BY fiscal_year, cost_center
