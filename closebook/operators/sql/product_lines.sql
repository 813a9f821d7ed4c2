-- Reportable invoice lines with a known division, product and date.
SELECT *, date_trunc('month', calendar_date)::DATE AS month, gross_amount + return_amount + adjustment_amount AS net
FROM fact_revenue JOIN dim_division USING (division_id) JOIN dim_product USING (product_id)
JOIN dim_date USING (date_key)
WHERE NOT is_intercompany AND NOT is_test_data
