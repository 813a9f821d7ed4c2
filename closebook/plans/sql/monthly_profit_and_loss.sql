WITH sales AS (
    SELECT fiscal_year, month, sum(gross_amount) AS gross, sum(return_amount) AS returned,
        sum(adjustment_amount) AS adjusted, sum(net) AS revenue, sum(cogs) AS cost
    FROM product_lines
    GROUP BY ALL
), spending AS (
    SELECT fiscal_year, month, sum(actual_amount) AS spent FROM center_expenses GROUP BY ALL
)
SELECT month, ifnull(gross, 0) AS gross_revenue, ifnull(returned, 0) AS returns, ifnull(adjusted, 0) AS adjustments,
    ifnull(revenue, 0) AS net_revenue, ifnull(cost, 0) AS cogs, net_revenue - cogs AS gross_profit,
    ifnull(spent, 0) AS opex, gross_profit - opex AS operating_income,
    operating_income / nullif(net_revenue, 0) AS operating_margin_pct,
    sum(operating_income) OVER (PARTITION BY fiscal_year ORDER BY month) AS operating_income_ytd
FROM sales FULL JOIN spending USING (fiscal_year, month)
