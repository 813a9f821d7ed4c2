WITH view_rows AS (
    SELECT 'revenue_by_division' AS view_name, month, sum(net) AS amount
    FROM product_lines GROUP BY division, region, product_line, therapeutic_class, month
    UNION ALL
    SELECT 'margin_bridge', month, sum(net)
    FROM product_lines WHERE division IS NOT NULL AND product_line IS NOT NULL GROUP BY division, product_line, month
    UNION ALL
    SELECT 'constant_currency_revenue', month, sum(net) FROM currency_lines GROUP BY division, currency_code, month
    UNION ALL
    SELECT 'opex_variance', month, sum(actual_amount)
    FROM center_expenses GROUP BY cost_center, department, function_area, expense_category, month
    UNION ALL
    SELECT unnest(['revenue_by_division', 'margin_bridge', 'constant_currency_revenue', 'opex_variance']), NULL, NULL
)
SELECT view_name, count(month) AS row_count, ifnull(sum(amount), 0) AS total,
    (SELECT count(*) = count(DISTINCT transaction_id) FROM fact_revenue)
        AND NOT EXISTS (FROM fact_revenue ANTI JOIN dim_division USING (division_id)) AS validation_pass
FROM view_rows
GROUP BY view_name
