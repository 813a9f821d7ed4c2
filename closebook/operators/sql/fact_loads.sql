-- The load time of every row of both facts, and one row without a time so that an empty table is not missed.
SELECT 'fact_revenue' AS table_name, _loaded_at FROM fact_revenue
UNION ALL SELECT 'fact_opex', _loaded_at FROM fact_opex
UNION ALL VALUES ('fact_revenue', NULL), ('fact_opex', NULL)
