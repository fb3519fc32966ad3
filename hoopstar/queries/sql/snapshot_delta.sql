-- uses: key_audit
SELECT table_name, k.row_count, coalesce(s.row_count, 0) AS previous_rows,
    k.row_count - previous_rows AS row_change
FROM key_audit k LEFT JOIN data_status s USING (table_name)
WHERE row_change <> 0
