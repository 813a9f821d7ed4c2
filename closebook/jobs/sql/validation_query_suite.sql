WITH last_month AS (
    SELECT sum(gross_amount + return_amount + adjustment_amount) AS raw,
        (SELECT sum(net) FROM product_lines WHERE month = '2026-11-01') AS reported
    FROM fact_revenue JOIN dim_date USING (date_key)
    WHERE NOT is_intercompany AND NOT is_test_data AND calendar_date BETWEEN '2026-11-01' AND '2026-11-30'
), loads AS (
    SELECT count(*) FILTER (_loaded_at >= '2026-12-09') AS today,
        count(*) FILTER (_loaded_at < '2026-12-09') AS earlier,
        date_trunc('hour', max(_loaded_at)) AS latest
    FROM fact_loads
    GROUP BY table_name
), budgeted AS (
    SELECT count(DISTINCT fiscal_month) AS months
    FROM fact_opex JOIN dim_cost_center USING (cost_center_id) JOIN dim_date USING (date_key)
    WHERE budget_amount IS NOT NULL AND fiscal_year = 2026
    GROUP BY cost_center_name
), counted(check_name, findings) AS (
    SELECT 'row_count', count(*) FROM loads WHERE today = 0 OR 10 * abs(today - earlier) > earlier
    UNION ALL SELECT 'orphans', count(DISTINCT join_path) FROM fact_codes WHERE required AND NOT known
    UNION ALL SELECT 'nulls',
        (EXISTS (FROM fact_revenue WHERE gross_amount + return_amount + adjustment_amount IS NULL))::BIGINT
        + (EXISTS (FROM fact_revenue WHERE division_id IS NULL))::BIGINT
        + (EXISTS (FROM fact_opex WHERE actual_amount IS NULL))::BIGINT
    UNION ALL SELECT 'reconciliation', count(*) FROM last_month WHERE raw > 0 AND 1000 * abs(reported - raw) > raw
    UNION ALL SELECT 'duplicates', least(count(*), 20)
        FROM (SELECT count(*) AS n FROM fact_revenue GROUP BY transaction_id) WHERE n > 1
    UNION ALL SELECT 'budget', count(*) FROM budgeted WHERE months < 12
    UNION ALL SELECT 'freshness', count(*) FROM loads WHERE latest + INTERVAL 18 HOUR < '2026-12-09 06:00:00'
)
SELECT *, findings = 0 AS passed FROM counted
