SELECT date_trunc('hour', _loaded_at) AS hour_start, count(*) AS row_count,
    count(*) - count(d.division_id) AS orphan_divisions, count(*) - count(p.product_id) AS orphan_products,
    count(*) - count(gross_amount + return_amount + adjustment_amount) AS null_amounts,
    count(*) FILTER (_loaded_at >= date_trunc('month', calendar_date) + INTERVAL '1 month 9 days') AS late_rows,
    orphan_divisions > 0 OR orphan_products > 0 OR null_amounts > 0 AS alert
FROM fact_revenue AS f
LEFT JOIN dim_division AS d ON d.division_id = f.division_id
LEFT JOIN dim_product AS p ON p.product_id = f.product_id
LEFT JOIN dim_date USING (date_key)
GROUP BY hour_start
