WITH periods(month, year_start) AS (
    VALUES (DATE '2026-11-01', DATE '2026-07-01'), (DATE '2025-11-01', DATE '2025-07-01')
), figures AS (
    SELECT p.month,
        (SELECT sum(ifnull(net, 0)) FROM product_lines WHERE month = p.month) AS net_revenue,
        (SELECT sum(ifnull(net, 0)) FROM product_lines WHERE month BETWEEN year_start AND p.month) AS net_revenue_ytd,
        (SELECT sum(ifnull(net, 0)) FROM product_lines WHERE month BETWEEN p.month - INTERVAL 11 MONTH AND p.month)
            AS net_revenue_r12m,
        (SELECT sum(ifnull(net, 0) - ifnull(cogs, 0)) FROM product_lines WHERE month = p.month) AS gross_profit,
        (SELECT sum(ifnull(actual_amount, 0) - ifnull(budget_amount, 0)) FROM center_expenses WHERE month = p.month)
            AS opex_variance
    FROM periods AS p
), cards AS (
    SELECT month,
        unnest(['net_revenue', 'net_revenue_ytd', 'net_revenue_r12m', 'gross_profit', 'gross_margin_pct',
            'opex_variance']) AS card,
        unnest([net_revenue, net_revenue_ytd, net_revenue_r12m, gross_profit, gross_profit / nullif(net_revenue, 0),
            opex_variance]::DOUBLE[]) AS value
    FROM figures
)
SELECT card, now.value, was.value AS value_py, now.value - was.value AS change,
    (sign(change) * if(card = 'opex_variance', -1, 1))::INT AS direction
FROM cards AS now JOIN cards AS was USING (card)
WHERE now.month > was.month
