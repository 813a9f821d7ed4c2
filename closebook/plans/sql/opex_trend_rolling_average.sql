WITH series AS (
    SELECT false AS is_total, department, month, sum(actual_amount) AS actual FROM center_expenses
    GROUP BY department, month
    UNION ALL
    SELECT true, NULL, month, sum(actual_amount) FROM center_expenses GROUP BY month
)
SELECT *, avg(actual) OVER (PARTITION BY is_total, department ORDER BY month ROWS 2 PRECEDING) AS actual_3m_avg
FROM series
