-- Every value in the numeric columns of the curated tables.
-- uses: curated_columns, curated_cells
SELECT table_name, column_name, try_cast(value AS DOUBLE) AS x
FROM curated_cells JOIN curated_columns USING (table_name, column_name)
WHERE data_type IN ('bigint', 'double') AND value IS NOT NULL
