SELECT * FROM (SELECT transaction_id, count(*) AS occurrences FROM fact_revenue GROUP BY ALL)
WHERE occurrences > 1
ORDER BY occurrences DESC, transaction_id
LIMIT 20
