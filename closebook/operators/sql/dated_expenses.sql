-- Reportable expense rows with a known date.
SELECT *, date_trunc('month', calendar_date)::DATE AS month
FROM fact_opex JOIN dim_date USING (date_key)
WHERE NOT is_test_data
