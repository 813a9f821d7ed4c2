SELECT month, product_line, sum(net) AS net_revenue, sum(sum(net)) OVER (PARTITION BY month) AS month_total
FROM product_lines
WHERE month BETWEEN '2025-11-01' AND '2026-11-01'
GROUP BY month, product_line
