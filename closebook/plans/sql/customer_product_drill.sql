SELECT division, month, customer_id, product_id, customer_name, product_name, sum(net) AS net_revenue,
    sum(cogs) AS cogs, sum(quantity)::BIGINT AS units_sold, ifnull(sum(net), 0) - ifnull(sum(cogs), 0) AS gross_profit,
    gross_profit / nullif(net_revenue, 0) AS gross_margin_pct
FROM product_lines LEFT JOIN dim_customer USING (customer_id)
GROUP BY division, month, customer_id, product_id, customer_name, product_name
