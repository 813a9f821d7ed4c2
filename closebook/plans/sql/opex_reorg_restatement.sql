WITH RECURSIVE links AS (
    SELECT cost_center_id AS old_id, successor_id AS new_id
    FROM dim_cost_center
    WHERE successor_id IN (SELECT cost_center_id FROM dim_cost_center)
), walks AS (
    SELECT cost_center_id AS first_id, cost_center_id AS last_id, [cost_center_id] AS visited FROM dim_cost_center
    UNION ALL
    SELECT first_id, new_id, list_append(visited, new_id)
    FROM walks JOIN links ON old_id = last_id
    WHERE NOT list_contains(visited, new_id)
), ends AS (
    SELECT first_id, last_id, len(visited) - 1 AS hops FROM walks WHERE last_id NOT IN (SELECT old_id FROM links)
)
SELECT today.cost_center_id, fiscal_year, today.cost_center_name, ifnull(sum(actual_amount), 0) AS actual,
    ifnull(sum(budget_amount), 0) AS budget, actual - budget AS variance,
    count(DISTINCT spent.cost_center_id) AS source_centers, ifnull(max(hops), 0)::INTEGER AS max_hops
FROM center_expenses AS spent
LEFT JOIN ends ON first_id = spent.cost_center_id
JOIN dim_cost_center AS today ON today.cost_center_id = coalesce(last_id, spent.cost_center_id)
GROUP BY 1, 2, 3
