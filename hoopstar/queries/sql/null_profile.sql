-- uses: column_totals
SELECT table_name,
    (row_number() OVER (PARTITION BY table_name ORDER BY null_count DESC, position))::INT AS rank,
    column_name, null_count,
    round_even(1000 * null_count / nullif(row_count, 0), 0) / 10 AS null_pct
FROM column_totals
QUALIFY rank <= 10
