-- uses: curated_columns, text_frequencies
SELECT * FROM text_frequencies
SEMI JOIN (
    SELECT * FROM curated_columns WHERE data_type = 'string'
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY position) <= 2
) USING (table_name, column_name)
WHERE rank <= 10
