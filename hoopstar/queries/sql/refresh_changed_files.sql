-- uses: raw_file_versions, discover_files
WITH first_run AS (
    SELECT * FROM raw_file_versions
    WHERE 2 * epoch_us(modified_at) <= (
        SELECT epoch_us(min(modified_at)) + epoch_us(max(modified_at)) FROM landing_files
    )
    QUALIFY size_bytes IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY folder, file_name ORDER BY modified_at DESC, file_id DESC
    )
)
SELECT folder, file_name, CASE
        WHEN b.file_id IS NULL THEN 'new'
        WHEN a.file_id IS NULL THEN 'deleted'
        WHEN a.modified_at <> b.modified_at OR a.size_bytes <> b.size_bytes THEN 'rewritten'
        ELSE 'unchanged'
    END AS action,
    b.file_id AS before_file_id, a.file_id AS after_file_id,
    coalesce(a.size_bytes, 0) - coalesce(b.size_bytes, 0) AS size_change
FROM first_run b FULL JOIN discover_files a USING (folder, file_name)
