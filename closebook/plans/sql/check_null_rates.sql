SELECT * FROM field_nulls WHERE 200 * null_count > row_count
