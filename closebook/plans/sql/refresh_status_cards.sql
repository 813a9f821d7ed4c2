SELECT max(_loaded_at) AS last_refresh,
    max(_loaded_at) FILTER (table_name = 'fact_revenue') AS revenue_loaded_at,
    max(_loaded_at) FILTER (table_name = 'fact_opex') AS opex_loaded_at,
    count(_loaded_at) FILTER (table_name = 'fact_revenue') AS revenue_rows,
    count(_loaded_at) FILTER (table_name = 'fact_opex') AS opex_rows
FROM fact_loads
