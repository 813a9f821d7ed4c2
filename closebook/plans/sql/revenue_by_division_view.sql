SELECT division, region, product_line, therapeutic_class, fiscal_year, fiscal_quarter, month,
    sum(gross_amount) AS gross_revenue, sum(return_amount) AS returns, sum(adjustment_amount) AS adjustments,
    sum(net) AS net_revenue, sum(cogs) AS cogs, sum(quantity)::BIGINT AS units_sold,
    if(sum(net) = 0, 0, (sum(net) - sum(cogs)) / sum(net)) AS gross_margin_pct,
    lag(sum(net), 12) OVER series AS net_revenue_py,
    sum(sum(net)) OVER (series ROWS 11 PRECEDING) AS net_revenue_r12m,
    sum(sum(net)) OVER (fiscal ROWS UNBOUNDED PRECEDING) AS net_revenue_ytd,
    lag(sum(net)) OVER series AS net_revenue_prior_month,
    (rank() OVER (PARTITION BY month ORDER BY sum(net) DESC NULLS FIRST))::INTEGER AS division_revenue_rank
FROM product_lines
GROUP BY division, region, product_line, therapeutic_class, fiscal_year, fiscal_quarter, month
WINDOW series AS (PARTITION BY division, product_line ORDER BY month, region, therapeutic_class),
    fiscal AS (PARTITION BY division, product_line, fiscal_year ORDER BY month, region, therapeutic_class)
