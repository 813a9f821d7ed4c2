WITH monthly AS (
    SELECT division, product_line, month, ifnull(sum(gross_amount), 0) AS gross_revenue,
        ifnull(sum(return_amount), 0) AS returns,
        lag(ifnull(sum(return_amount), 0)) OVER (PARTITION BY division, product_line ORDER BY month) AS returns_pp
    FROM product_lines
    GROUP BY division, product_line, month
)
SELECT *, "returns" - ifnull(returns_pp, 0) AS returns_effect, -"returns" / nullif(gross_revenue, 0) AS return_rate
FROM monthly
