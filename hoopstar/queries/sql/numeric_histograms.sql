-- Scaled by 2^52, values from 1 up are whole numbers, so bins are found in exact arithmetic.
-- uses: curated_columns, numeric_cells
WITH chosen AS (
    SELECT table_name, column_name FROM curated_columns WHERE data_type IN ('bigint', 'double')
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY position) <= 4
), spans AS (
    SELECT table_name, column_name,
        min(x) - if(min(x) = max(x), 0.5, 0) AS a, max(x) + if(min(x) = max(x), 0.5, 0) AS b
    FROM numeric_cells JOIN chosen USING (table_name, column_name)
    GROUP BY ALL
), binned AS (
    SELECT table_name, column_name, x, least(20, 1
        + 20 * ((x * 2 ^ 52)::HUGEINT - (a * 2 ^ 52)::HUGEINT)
        // ((b * 2 ^ 52)::HUGEINT - (a * 2 ^ 52)::HUGEINT)) AS bin
    FROM numeric_cells JOIN spans USING (table_name, column_name)
)
SELECT table_name, column_name, bin::INT AS bin, a + (bin - 1) * (b - a) / 20 AS lo,
    a + bin * (b - a) / 20 AS hi, count(x) AS n
FROM (SELECT *, unnest(range(1, 21)) AS bin FROM spans)
LEFT JOIN binned USING (table_name, column_name, bin)
GROUP BY ALL
