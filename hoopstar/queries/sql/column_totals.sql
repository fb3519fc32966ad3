-- The size, nulls and longest text of every curated column.
-- uses: curated_columns, curated_cells
SELECT k.*, count(c.column_name) AS row_count, count(c.column_name) - count(value) AS null_count,
    (max(length(value)) FILTER (data_type = 'string'))::INT AS max_length
FROM curated_columns k LEFT JOIN curated_cells c USING (table_name, column_name)
GROUP BY ALL
