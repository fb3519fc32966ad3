-- uses: column_totals
SELECT table_name, column_name, position, data_type, null_count > 0 AS has_nulls, max_length,
    row_count, column_count
FROM column_totals
