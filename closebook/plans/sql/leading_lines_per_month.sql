SELECT month, division, region, product_line, therapeutic_class, sum(net) AS net_revenue,
    (rank() OVER (PARTITION BY month ORDER BY sum(net) DESC NULLS FIRST))::INTEGER AS division_revenue_rank
FROM product_lines
GROUP BY month, division, region, product_line, therapeutic_class
QUALIFY division_revenue_rank <= 3
