-- uses: dim_team, clean_players, normalize_player_info
-- uses: clean_games, clean_summaries, clean_other_stats
WITH with_teams AS (
    SELECT table_name, game_id AS key_value,
        @league_team(team_id_home) NOT IN (SELECT team_id FROM dim_team)
            OR @league_team(team_id_away) NOT IN (SELECT team_id FROM dim_team) AS orphan
    FROM (
        SELECT 'game' AS table_name, game_id, team_id_home, team_id_away FROM clean_games
        UNION ALL SELECT 'other_stats', game_id, team_id_home, team_id_away FROM clean_other_stats
    )
), judged AS (
    SELECT * FROM with_teams
    UNION ALL SELECT 'team', team_id, false FROM dim_team
    UNION ALL SELECT 'player', player_id, false FROM clean_players
    UNION ALL
    SELECT 'common_player_info', player_id,
        NOT EXISTS (SELECT 1 FROM clean_players p WHERE p.player_id = i.player_id)
    FROM normalize_player_info i
    UNION ALL
    SELECT 'game_summary', game_id, NOT EXISTS (
        SELECT 1 FROM with_teams WHERE table_name = 'game' AND key_value = game_id AND NOT orphan
    )
    FROM clean_summaries
), counted AS (
    SELECT table_name, key_value,
        CASE WHEN key_value IS NULL THEN 'null_key' WHEN orphan THEN 'orphan'
            ELSE 'duplicate' END AS reason,
        count(*) AS n
    FROM judged
    GROUP BY ALL
)
SELECT table_name, key_value, reason, n - (reason = 'duplicate')::INT AS rejected_rows,
    bool_or(reason = 'duplicate') OVER (PARTITION BY table_name, key_value) AS key_loaded
FROM counted
QUALIFY rejected_rows > 0
