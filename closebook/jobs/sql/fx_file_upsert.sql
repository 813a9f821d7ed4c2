WITH shaped AS (
    SELECT line_id, received_at, split_part(line_text, ',', 1) AS currency_pair,
        try_cast(split_part(line_text, ',', 2) AS DATE) AS rate_date,
        try_cast(split_part(line_text, ',', 3) AS DECIMAL(12, 6)) AS rate
    FROM landing_lines
    WHERE feed = 'fx' AND line_no > 1
        AND regexp_full_match(line_text, '[A-Z]{3}/[A-Z]{3},[0-9]{4}-[0-9]{2}-[0-9]{2},[0-9]{1,6}(\.[0-9]{1,6})?')
), winners AS (
    SELECT currency_pair, rate_date, rate
    FROM shaped
    WHERE rate_date >= '0001-01-01' AND rate > 0
    QUALIFY row_number() OVER (PARTITION BY currency_pair, rate_date ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT *, 'unchanged' AS action FROM fact_fx_rates ANTI JOIN winners USING (currency_pair, rate_date)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN fact_fx_rates USING (currency_pair, rate_date)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN fact_fx_rates USING (currency_pair, rate_date)
