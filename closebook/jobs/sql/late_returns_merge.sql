WITH winners AS (
    SELECT * EXCLUDE (line_id, reject_reason)
    FROM landed_revenue
    WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _loaded_at DESC, line_id DESC) = 1
)
SELECT *, 'unchanged' AS action FROM fact_revenue ANTI JOIN winners USING (transaction_id)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN fact_revenue USING (transaction_id)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN fact_revenue USING (transaction_id)
