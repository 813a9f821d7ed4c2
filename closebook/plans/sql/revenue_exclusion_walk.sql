WITH judged AS (
    SELECT date_trunc('month', calendar_date)::DATE AS month, gross_amount + return_amount + adjustment_amount AS net,
        CASE WHEN is_test_data THEN 'test'
             WHEN is_intercompany THEN 'intercompany'
             WHEN is_test_data IS NULL OR is_intercompany IS NULL THEN 'null_flag'
             WHEN calendar_date IS NULL THEN 'unknown_date'
             WHEN NOT EXISTS (FROM dim_division AS d WHERE d.division_id = f.division_id) THEN 'unknown_division'
             WHEN NOT EXISTS (FROM dim_product AS p WHERE p.product_id = f.product_id) THEN 'unknown_product'
             WHEN net IS NULL THEN 'null_amount'
             ELSE 'reported' END AS outcome
    FROM fact_revenue AS f LEFT JOIN dim_date USING (date_key)
)
SELECT month, outcome, count(*) AS row_count, ifnull(sum(net), 0) AS net_amount FROM judged GROUP BY ALL
