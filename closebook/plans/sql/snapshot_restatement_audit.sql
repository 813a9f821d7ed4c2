WITH judged AS (
    SELECT division, month, net, return_amount, _loaded_at >= month + INTERVAL '1 month 9 days' AS late,
        EXISTS (
            FROM fact_revenue AS other WHERE other.transaction_id = line.transaction_id
                AND other._loaded_at < line._loaded_at
        ) AS again
    FROM product_lines AS line
)
SELECT division, month, ifnull(sum(net) FILTER (NOT late), 0) AS net_at_close,
    ifnull(sum(net) FILTER (late AND NOT again), 0) AS late_new_net,
    ifnull(sum(net) FILTER (late AND again), 0) AS reloaded_net,
    ifnull(sum(net), 0) AS net_now, ifnull(sum(return_amount) FILTER (late AND again), 0) AS reloaded_returns,
    count(*) FILTER (late) AS late_lines
FROM judged
GROUP BY ALL
