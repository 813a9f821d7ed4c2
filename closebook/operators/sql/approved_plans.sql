-- Approved plan lines with an amount and a known date.
SELECT *, date_trunc('month', calendar_date)::DATE AS month
FROM budget_versions JOIN dim_date USING (date_key)
WHERE approved_at IS NOT NULL AND amount IS NOT NULL
