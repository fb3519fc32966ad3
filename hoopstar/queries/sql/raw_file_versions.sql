-- Every version of every raw file outside subfolders.
SELECT folder, file_name, split_part(replace(file_name, '_raw', ''), '.', 1) AS table_name,
    split_part(file_name, '.', -1) AS format, file_id, modified_at,
    octet_length(content) AS size_bytes
FROM landing_files
WHERE NOT contains(file_name, '/')
    AND regexp_matches(file_name, '_raw\.(csv|xlsx|xls|json|parquet)$')
