-- uses: column_totals
SELECT table_name, row_count, column_count, data_type, count(*)::INT AS columns_of_type
FROM column_totals
GROUP BY ALL
