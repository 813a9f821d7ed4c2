WITH invoiced AS (
    SELECT transaction_id, min(calendar_date) AS invoice_date,
        ifnull(sum(gross_amount + return_amount + adjustment_amount), 0) AS invoice_net
    FROM fact_revenue JOIN dim_date USING (date_key)
    WHERE NOT is_intercompany AND NOT is_test_data
    GROUP BY ALL
), posted AS (
    SELECT transaction_id, min(accounting_date) AS posted_date, ifnull(sum(amount), 0) AS gl_amount
    FROM gl_extract
    WHERE transaction_id IS NOT NULL AND account IN ('sales', 'returns', 'adjustments')
    GROUP BY ALL
), timed AS (
    SELECT *, if(invoice_date IS NULL OR posted_date IS NULL, NULL, (
        SELECT count(*) FROM dim_date WHERE is_business_day AND calendar_date > invoice_date
            AND calendar_date <= posted_date
    ))::INTEGER AS business_days
    FROM invoiced FULL JOIN posted USING (transaction_id)
    WHERE invoice_date IS NULL OR invoice_date >= '2026-01-01'
)
SELECT transaction_id,
    CASE WHEN posted_date IS NULL THEN 'not_posted' WHEN invoice_date IS NULL THEN 'not_invoiced'
         WHEN invoice_net <> gl_amount THEN 'amount' WHEN business_days > 5 THEN 'late' END AS break_type,
    invoice_date, posted_date, invoice_net, gl_amount, business_days
FROM timed
WHERE break_type IS NOT NULL
