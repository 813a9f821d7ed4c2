SELECT division, month, count(*) AS line_count, sum(gross_amount) AS gross_revenue, sum(return_amount) AS returns,
    sum(net) AS net_revenue, sum(cogs) AS cogs, sum(quantity)::BIGINT AS units_sold,
    if(sum(net) = 0, 0, (sum(net) - sum(cogs)) / sum(net)) AS gross_margin_pct
FROM product_lines
GROUP BY division, month
