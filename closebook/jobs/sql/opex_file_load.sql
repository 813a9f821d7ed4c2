WITH shaped AS (
    SELECT line_id, file_name, received_at,
        [nullif(trim(field, '"'), '') FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^",]*),', 1)] AS f
    FROM landing_lines
    WHERE feed = 'opex' AND line_no > 1 AND regexp_full_match(line_text || ',', '(("[^"]*"|[^",]*),){6}')
)
SELECT line_id, file_name, f[1] AS cost_center_id, f[2]::BIGINT AS date_key, f[3] AS expense_category,
    f[4]::DECIMAL(15, 2) AS actual_amount, f[5]::DECIMAL(15, 2) AS budget_amount, lower(f[6]) = 'true' AS is_test_data,
    received_at AS _loaded_at
FROM shaped
WHERE f[1] IS NOT NULL AND regexp_full_match(f[2], '[0-9]{8}')
    AND regexp_full_match(ifnull(f[4], '0'), '-?[0-9]{1,13}(\.[0-9]{1,2})?')
    AND regexp_full_match(ifnull(f[5], '0'), '-?[0-9]{1,13}(\.[0-9]{1,2})?')
    AND lower(ifnull(f[6], 'false')) IN ('true', 'false')
