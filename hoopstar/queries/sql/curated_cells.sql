-- Every cell of the six curated tables, as text.
-- uses: clean_teams, clean_players, normalize_player_info
-- uses: clean_games, clean_summaries, clean_other_stats
SELECT 'team' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_teams)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'player' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_players)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'common_player_info' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM normalize_player_info)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'game' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_games)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'game_summary' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_summaries)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'other_stats' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_other_stats)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
