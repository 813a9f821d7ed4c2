-- The lines of the landed revenue files below the header: typed if they are well-formed, else with a reason.
WITH judged AS (
    SELECT line_id, received_at,
        list_transform(string_split(line_text, ','), lambda field: nullif(field, '')) AS fields,
        CASE WHEN len(fields) <> 13 THEN 'field_count'
             WHEN fields[1] IS NULL THEN 'missing_id'
             WHEN NOT regexp_full_match(fields[6], '[0-9]{8}')
               OR list_bool_or([NOT regexp_full_match(amount, '-?[0-9]{1,13}(\.[0-9]{1,2})?')
                   FOR amount IN fields[7:10]])
               OR NOT regexp_full_match(fields[11], '-?[0-9]{1,9}')
               OR list_bool_or([lower(flag) NOT IN ('true', 'false') FOR flag IN fields[12:13]]) THEN 'bad_value'
        END AS reject_reason
    FROM landing_lines
    WHERE feed = 'revenue' AND line_no > 1
), accepted AS (
    SELECT line_id, reject_reason, if(reject_reason IS NULL, fields, NULL) AS f,
        if(reject_reason IS NULL, received_at, NULL) AS _loaded_at
    FROM judged
)
SELECT line_id, reject_reason, f[1] AS transaction_id, f[2] AS division_id, f[3] AS product_id, f[4] AS customer_id,
    f[5] AS currency_id, f[6]::BIGINT AS date_key, f[7]::DECIMAL(15, 2) AS gross_amount,
    f[8]::DECIMAL(15, 2) AS return_amount, f[9]::DECIMAL(15, 2) AS adjustment_amount, f[10]::DECIMAL(15, 2) AS cogs,
    f[11]::INTEGER AS quantity, lower(f[12]) = 'true' AS is_intercompany, lower(f[13]) = 'true' AS is_test_data,
    _loaded_at
FROM accepted
