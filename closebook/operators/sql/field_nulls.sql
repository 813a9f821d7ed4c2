-- The number of rows and of nulls in every field of both facts.
WITH filled AS (
    SELECT 'fact_revenue' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM fact_revenue) ON * EXCLUDE (row_count))
    UNION ALL
    SELECT 'fact_opex', *
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM fact_opex) ON * EXCLUDE (row_count))
)
SELECT table_name, name AS column_name, row_count, row_count - value AS null_count,
    null_count / nullif(row_count, 0) AS null_rate
FROM filled
