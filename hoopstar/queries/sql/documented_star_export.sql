-- uses: key_audit
SELECT exported AS table_name, source_rows,
    source_rows - k.row_count + null_keys AS null_key_rows,
    surplus_rows - null_keys AS duplicates_removed,
    (k.row_count - surplus_rows) * sides AS row_count, column_count
FROM (
    SELECT 'dim_team', 'team', count(*), 1, 7 FROM team_raw
    UNION ALL SELECT 'dim_player', 'player', count(*), 1, 5 FROM player_raw
    UNION ALL SELECT 'fact_game', 'game', count(*), 1, 55 FROM game_raw
    UNION ALL SELECT 'game_summary', 'game_summary', count(*), 1, 14 FROM game_summary_raw
    UNION ALL SELECT 'other_stats', 'other_stats', count(*), 1, 26 FROM other_stats_raw
    UNION ALL SELECT 'fact_team_game', 'other_stats', count(*), 2, 16 FROM other_stats_raw
) AS exports (exported, source, source_rows, sides, column_count)
JOIN key_audit k ON k.table_name = source
