WITH sides AS (
    SELECT division, month, net, NULL AS amount FROM product_lines
    UNION ALL
    SELECT division, date_trunc('month', accounting_date)::DATE, NULL, amount
    FROM gl_extract JOIN dim_division USING (division_id)
    WHERE account IN ('sales', 'returns', 'adjustments')
)
SELECT division, month, ifnull(sum(net), 0) AS reported_net, ifnull(sum(amount), 0) AS gl_net,
    reported_net - gl_net AS difference, abs(difference / nullif(gl_net, 0)) AS pct_difference,
    1000 * abs(difference) <= abs(gl_net) AS passed
FROM sides
WHERE month BETWEEN '2026-01-01' AND '2026-11-01'
GROUP BY division, month
