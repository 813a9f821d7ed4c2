WITH entries AS (
    SELECT division, transaction_id, month, true AS is_line, ifnull(net, 0) AS reported, 0 AS posted FROM product_lines
    UNION ALL
    SELECT division, transaction_id, date_trunc('month', accounting_date)::DATE, false, 0, ifnull(amount, 0)
    FROM gl_extract JOIN dim_division USING (division_id)
    WHERE account IN ('sales', 'returns', 'adjustments')
), explained AS (
    SELECT *, posted - reported AS gap, CASE
        WHEN transaction_id IS NULL THEN 'manual'
        WHEN bool_or(is_line) OVER that_month AND bool_or(NOT is_line) OVER that_month THEN 'amount'
        WHEN bool_or(is_line) OVER item AND bool_or(NOT is_line) OVER item THEN 'timing'
        ELSE 'never' END AS cause
    FROM entries
    WINDOW item AS (PARTITION BY division, transaction_id), that_month AS (PARTITION BY division, transaction_id, month)
)
SELECT division, month, sum(reported) AS reported_net,
    sum(if(cause = 'manual', gap, 0)) AS manual_entries,
    sum(if(cause = 'amount', gap, 0)) AS amount_differences,
    sum(if(cause = 'timing' AND is_line, gap, 0)) AS posted_other_month,
    sum(if(cause = 'timing' AND NOT is_line, gap, 0)) AS invoiced_other_month,
    sum(if(cause = 'never' AND is_line, gap, 0)) AS never_posted,
    sum(if(cause = 'never' AND NOT is_line, gap, 0)) AS never_reported,
    sum(posted) AS gl_net
FROM explained
WHERE month BETWEEN '2026-01-01' AND '2026-11-01'
GROUP BY division, month
