WITH latest AS (
    SELECT division, amount
    FROM approved_plans JOIN dim_division USING (division_id)
    WHERE plan_kind = 'revenue' AND month BETWEEN '2026-07-01' AND '2026-11-01'
    QUALIFY row_number()
        OVER (PARTITION BY cost_center_id, division_id, month ORDER BY version_no DESC, plan_line_id DESC) = 1
), planned AS (
    SELECT division, sum(amount) AS plan_ytd FROM latest GROUP BY division
), sold AS (
    SELECT division, sum(net) AS net FROM product_lines WHERE month BETWEEN '2026-07-01' AND '2026-11-01'
    GROUP BY division
)
SELECT coalesce(sold.division, planned.division) AS division, ifnull(net, 0) AS actual_ytd, plan_ytd,
    actual_ytd - plan_ytd AS gap, actual_ytd / nullif(plan_ytd, 0) AS attainment
FROM sold FULL JOIN planned ON sold.division IS NOT DISTINCT FROM planned.division
