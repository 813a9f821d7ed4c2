-- Reportable expense rows with a known cost center and date.
SELECT *, date_trunc('month', calendar_date)::DATE AS month, cost_center_name AS cost_center
FROM fact_opex JOIN dim_cost_center USING (cost_center_id) JOIN dim_date USING (date_key)
WHERE NOT is_test_data
