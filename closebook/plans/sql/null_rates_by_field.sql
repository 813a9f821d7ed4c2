SELECT *, 200 * null_count > row_count AS over_limit FROM field_nulls
