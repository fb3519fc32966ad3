-- uses: raw_file_versions
SELECT * FROM raw_file_versions
QUALIFY size_bytes IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY folder, file_name ORDER BY modified_at DESC, file_id DESC
)
