WITH totals AS (
    SELECT (SELECT sum(net) FROM product_lines WHERE month = '2026-11-01') AS view_revenue,
        sum(gross_amount + return_amount + adjustment_amount) AS raw_revenue
    FROM fact_revenue JOIN dim_date USING (date_key)
    WHERE NOT is_intercompany AND NOT is_test_data AND calendar_date BETWEEN '2026-11-01' AND '2026-11-30'
)
SELECT *, abs(view_revenue - raw_revenue) AS difference, difference / raw_revenue AS pct_difference
FROM totals
WHERE raw_revenue > 0 AND 1000 * difference > raw_revenue
