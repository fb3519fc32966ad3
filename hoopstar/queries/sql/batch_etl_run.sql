-- uses: key_audit, curated_columns
SELECT table_name, k.row_count, column_count,
    if(table_name IN ('game_summary', 'other_stats'), NULL, k.duplicate_rows) AS duplicate_rows,
    if(table_name IN ('game_summary', 'other_stats'), NULL, k.duplicate_rows = 0) AS key_ok,
    k.row_count - coalesce(s.row_count, 0) AS row_change
FROM key_audit k
JOIN (SELECT DISTINCT table_name, column_count FROM curated_columns) USING (table_name)
LEFT JOIN data_status s USING (table_name)
