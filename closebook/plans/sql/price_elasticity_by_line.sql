WITH points AS (
    SELECT product_line, product_id, currency_id, ln(gross_amount / quantity) AS x, ln(quantity) AS y
    FROM product_lines
    WHERE gross_amount > 0 AND quantity > 0 AND currency_id IS NOT NULL
), centered AS (
    SELECT *, x - avg(x) OVER cell AS dx, y - avg(y) OVER cell AS dy
    FROM points
    WINDOW cell AS (PARTITION BY product_id, currency_id)
)
SELECT product_line, count(*) AS line_count, count(DISTINCT (product_id, currency_id)) AS cell_count,
    CASE WHEN sum(dx * dx) >= 1e-9 THEN sum(dx * dy) / sum(dx * dx) END AS elasticity,
    CASE WHEN sum(dy * dy) >= 1e-9 THEN elasticity * sum(dx * dy) / sum(dy * dy) END AS r_squared
FROM centered
GROUP BY product_line
