WITH lacking AS (
    SELECT 'fact_revenue.net_revenue' AS field FROM fact_revenue
    WHERE gross_amount + return_amount + adjustment_amount IS NULL
    UNION ALL SELECT 'fact_revenue.division_id' FROM fact_revenue WHERE division_id IS NULL
    UNION ALL SELECT 'fact_opex.actual_amount' FROM fact_opex WHERE actual_amount IS NULL
)
SELECT field || ' nulls' AS check_name, count(*) AS null_count FROM lacking GROUP BY field
