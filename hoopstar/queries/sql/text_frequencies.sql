-- The values of every curated text column, ranked by how often they occur.
-- uses: curated_columns, curated_cells
SELECT table_name, column_name,
    (row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, value))::INT
        AS rank,
    value, count(*) AS n
FROM curated_cells JOIN curated_columns USING (table_name, column_name)
WHERE data_type = 'string' AND value IS NOT NULL
GROUP BY table_name, column_name, value
