-- Reportable invoice lines of any date under the saved slicers.
SELECT *, date_trunc('month', calendar_date)::DATE AS month, gross_amount + return_amount + adjustment_amount AS net
FROM fact_revenue JOIN dim_division USING (division_id) JOIN dim_product USING (product_id)
JOIN dim_customer USING (customer_id) JOIN dim_date USING (date_key)
WHERE NOT is_intercompany AND NOT is_test_data
    AND division IN ('Avrelin Care', 'Brindra Health', 'Ørvund Biologics')
    AND product_line IN ('Quorvex', 'Ostrevan', 'Umbrélis') AND channel IN ('direct', 'distributor')
