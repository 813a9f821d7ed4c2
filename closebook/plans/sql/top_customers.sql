WITH customers AS (
    SELECT customer_id, customer_name, sum(net) FILTER (month = '2026-11-01') AS net_revenue,
        sum(net) FILTER (month = '2025-11-01') AS net_revenue_py
    FROM product_lines JOIN dim_customer USING (customer_id)
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY net_revenue DESC, customer_id))::INTEGER AS position, *,
    (net_revenue - net_revenue_py) / nullif(net_revenue_py, 0) AS yoy_pct
FROM customers
WHERE net_revenue IS NOT NULL
QUALIFY position <= 20
