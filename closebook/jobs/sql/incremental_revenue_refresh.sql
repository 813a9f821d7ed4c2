SELECT division, product_line, month, count(*) AS line_count, ifnull(sum(net), 0) AS net_revenue,
    ifnull(sum(cogs), 0) AS cogs, ifnull(sum(quantity), 0)::BIGINT AS units_sold,
    sum(ifnull(sum(net), 0)) OVER (PARTITION BY division, product_line, fiscal_year ORDER BY month) AS net_revenue_ytd,
    max(_loaded_at) AS last_loaded_at
FROM product_lines
GROUP BY division, product_line, fiscal_year, month
