SELECT cost_center_name, count(DISTINCT fiscal_month) AS months_with_budget
FROM fact_opex JOIN dim_cost_center USING (cost_center_id) JOIN dim_date USING (date_key)
WHERE budget_amount IS NOT NULL AND fiscal_year = 2026
GROUP BY ALL
HAVING months_with_budget < 12
