WITH bought AS (
    SELECT division, customer_id, fiscal_year, ifnull(sum(net), 0) AS net
    FROM product_lines
    WHERE fiscal_month <= 5
    GROUP BY division, customer_id, fiscal_year
), paired AS (
    SELECT ifnull(now.division, was.division) AS name, now.net AS current_net, was.net AS prior_net
    FROM (FROM bought WHERE fiscal_year = 2027) AS now FULL JOIN (FROM bought WHERE fiscal_year = 2026) AS was
        ON now.division IS NOT DISTINCT FROM was.division AND now.customer_id IS NOT DISTINCT FROM was.customer_id
)
SELECT name AS division, ifnull(sum(prior_net), 0) AS net_revenue_py,
    ifnull(sum(current_net) FILTER (prior_net IS NULL), 0) AS won,
    ifnull(sum(current_net - prior_net) FILTER (current_net > prior_net), 0) AS grown,
    ifnull(sum(current_net - prior_net) FILTER (current_net < prior_net), 0) AS shrunk,
    ifnull(sum(-prior_net) FILTER (current_net IS NULL), 0) AS lost, ifnull(sum(current_net), 0) AS net_revenue,
    count(*) FILTER (prior_net IS NULL) AS customers_won, count(*) FILTER (current_net IS NULL) AS customers_lost
FROM paired
GROUP BY name
