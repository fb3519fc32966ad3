-- uses: key_audit
SELECT table_name, row_count FROM key_audit
