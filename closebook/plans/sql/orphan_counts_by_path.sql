WITH paths(join_path) AS (
    VALUES ('fact_revenue -> dim_division'), ('fact_revenue -> dim_product'), ('fact_opex -> dim_cost_center')
)
SELECT join_path, count(known) AS row_count, count(*) FILTER (NOT known) AS orphan_count,
    orphan_count / nullif(row_count, 0) AS orphan_rate
FROM paths LEFT JOIN fact_codes USING (join_path)
GROUP BY join_path
