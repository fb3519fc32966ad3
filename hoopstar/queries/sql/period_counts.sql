-- uses: curated_cells
SELECT table_name, column_name,
    coalesce(@whole(value), try_cast(trunc(@number(value)) AS BIGINT)) AS period, count(*) AS n
FROM curated_cells
WHERE regexp_matches(column_name, 'year|season') AND period IS NOT NULL
GROUP BY ALL
