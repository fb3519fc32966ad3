-- Every column of the six curated tables, with its position and type.
-- uses: clean_teams, clean_players, normalize_player_info
-- uses: clean_games, clean_summaries, clean_other_stats
SELECT table_name, column_name, position::INT AS position,
    replace(lower(column_type), 'varchar', 'string') AS data_type,
    (count(*) OVER (PARTITION BY table_name))::INT AS column_count
FROM (
    SELECT 'team' AS table_name, row_number() OVER () AS position, *
    FROM (DESCRIBE SELECT * FROM clean_teams)
    UNION ALL
    SELECT 'player' AS table_name, row_number() OVER () AS position, *
    FROM (DESCRIBE SELECT * FROM clean_players)
    UNION ALL
    SELECT 'common_player_info' AS table_name, row_number() OVER () AS position, *
    FROM (DESCRIBE SELECT * FROM normalize_player_info)
    UNION ALL
    SELECT 'game' AS table_name, row_number() OVER () AS position, *
    FROM (DESCRIBE SELECT * FROM clean_games)
    UNION ALL
    SELECT 'game_summary' AS table_name, row_number() OVER () AS position, *
    FROM (DESCRIBE SELECT * FROM clean_summaries)
    UNION ALL
    SELECT 'other_stats' AS table_name, row_number() OVER () AS position, *
    FROM (DESCRIBE SELECT * FROM clean_other_stats)
)
