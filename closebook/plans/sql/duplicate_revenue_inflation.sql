WITH judged AS (
    SELECT division, month, net, row_number() OVER (
        PARTITION BY transaction_id ORDER BY _loaded_at DESC, net DESC NULLS LAST, date_key DESC, division_id DESC
    ) = 1 AS kept
    FROM product_lines
)
SELECT division, month, ifnull(sum(net), 0) AS reported_net, ifnull(sum(net) FILTER (kept), 0) AS kept_net,
    ifnull(sum(net) FILTER (NOT kept), 0) AS inflation, count(*) FILTER (NOT kept) AS surplus_lines,
    inflation / nullif(kept_net, 0) AS inflation_pct
FROM judged
GROUP BY division, month
