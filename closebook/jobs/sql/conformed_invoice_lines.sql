SELECT transaction_id, calendar_date AS invoice_date, fiscal_year, fiscal_quarter, division, region, segment,
    product_id, product_line, therapeutic_class, customer_id, customer_name, channel, currency_code, quantity,
    net AS net_revenue, cogs,
    net - cogs AS gross_profit, if(net = 0, 0, gross_profit / net) AS gross_margin_pct
FROM product_lines LEFT JOIN dim_customer USING (customer_id) LEFT JOIN dim_currency USING (currency_id)
