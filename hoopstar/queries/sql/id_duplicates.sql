-- uses: curated_columns
WITH combinations AS (
    SELECT table_name, ids, count(*) AS n
    FROM (
        SELECT 'team' AS table_name, [team_id] AS ids FROM clean_teams
        UNION ALL SELECT 'player', [player_id] FROM clean_players
        UNION ALL SELECT 'common_player_info', [player_id, team_id] FROM normalize_player_info
        UNION ALL SELECT 'game', [game_id, season_id] FROM clean_games
        UNION ALL SELECT 'other_stats', [game_id, league_id] FROM clean_other_stats
        UNION ALL SELECT 'game_summary', [game_id, game_status_id, home_team_id, visitor_team_id]
            FROM clean_summaries
    )
    GROUP BY ALL
), names AS (
    SELECT table_name, string_agg(column_name, ',' ORDER BY position) AS id_columns
    FROM curated_columns WHERE ends_with(column_name, '_id') GROUP BY ALL
)
SELECT table_name, id_columns, coalesce(sum(n - 1), 0)::BIGINT AS duplicate_rows,
    count(*) FILTER (n > 1) AS repeated_groups
FROM names LEFT JOIN combinations USING (table_name)
GROUP BY ALL
