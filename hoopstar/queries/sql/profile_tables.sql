-- uses: column_totals, numeric_summary, text_frequencies
SELECT table_name, column_name, position,
    CASE data_type WHEN 'string' THEN 'text' WHEN 'timestamp' THEN 'timestamp' ELSE 'number' END
        AS kind,
    row_count, null_count, mean, min_value, max_value, t.value AS top_value, t.n AS top_count
FROM column_totals
LEFT JOIN numeric_summary USING (table_name, column_name)
LEFT JOIN (SELECT * FROM text_frequencies WHERE rank = 1) t USING (table_name, column_name)
