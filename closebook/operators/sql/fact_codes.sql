-- Every reference from a fact row to a dimension, and whether the dimension has that code.
WITH codes AS (
    SELECT 'fact_revenue' AS fact,
        unnest(['dim_division', 'dim_product', 'dim_customer', 'dim_currency', 'dim_date']) AS dim,
        unnest([division_id, product_id, customer_id, currency_id, date_key::VARCHAR]) AS code, _loaded_at
    FROM fact_revenue
    UNION ALL
    SELECT 'fact_opex', unnest(['dim_cost_center', 'dim_date']), unnest([cost_center_id, date_key::VARCHAR]), _loaded_at
    FROM fact_opex
), members AS (
    SELECT 'dim_division' AS dim, division_id AS code FROM dim_division
    UNION ALL SELECT 'dim_product', product_id FROM dim_product
    UNION ALL SELECT 'dim_customer', customer_id FROM dim_customer
    UNION ALL SELECT 'dim_currency', currency_id FROM dim_currency
    UNION ALL SELECT 'dim_cost_center', cost_center_id FROM dim_cost_center
    UNION ALL SELECT 'dim_date', date_key::VARCHAR FROM dim_date
)
SELECT fact || ' -> ' || dim AS join_path, dim IN ('dim_division', 'dim_product', 'dim_cost_center') AS required,
    codes.code, members.code IS NOT NULL AS known, _loaded_at
FROM codes LEFT JOIN members USING (dim, code)
