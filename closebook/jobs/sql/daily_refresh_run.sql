WITH counts AS (
    SELECT (SELECT count(DISTINCT (division, region, product_line, therapeutic_class, month)) FROM product_lines)
        AS revenue,
        (SELECT count(DISTINCT (cost_center, department, function_area, expense_category, month)) FROM center_expenses)
            AS opex,
        (SELECT count(*) FROM fact_revenue ANTI JOIN dim_division USING (division_id)) AS orphans,
        (SELECT count(*) FROM (SELECT count(*) AS n FROM fact_revenue GROUP BY transaction_id) WHERE n > 1) AS repeats
)
SELECT if(orphans + repeats = 0, 'success', 'failed') AS status, revenue AS rows_revenue, opex AS rows_opex,
    if(status = 'failed', format('orphan_keys={}, duplicates={}', orphans, repeats), NULL) AS error_message,
    status = 'success' AS validation_pass, format('{}: revenue_rows={}, opex_rows={}', status, revenue, opex) AS message
FROM counts
