-- The deviation is taken from the minimum up; on long ids as they are, DuckDB's loses digits.
-- uses: column_totals, numeric_cells
SELECT table_name, column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x - lowest) AS std,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
    quantile_cont(x, 0.75) AS q75, max(x) AS max_value,
    100 * any_value(null_count) / nullif(any_value(row_count), 0) AS missing_pct
FROM column_totals
LEFT JOIN (
    SELECT *, min(x) OVER (PARTITION BY table_name, column_name) AS lowest FROM numeric_cells
) USING (table_name, column_name)
WHERE data_type IN ('bigint', 'double')
GROUP BY table_name, column_name
