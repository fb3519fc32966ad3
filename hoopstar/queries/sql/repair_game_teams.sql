-- uses: clean_games, clean_other_stats
SELECT table_name, game_id, @league_team(home) AS team_id_home, @league_team(away) AS team_id_away,
    (home IS DISTINCT FROM team_id_home)::INT + (away IS DISTINCT FROM team_id_away)::INT
        AS repaired_sides
FROM (
    SELECT 'game', game_id, team_id_home, team_id_away FROM clean_games
    UNION ALL
    SELECT 'other_stats', game_id, team_id_home, team_id_away FROM clean_other_stats
) AS stored (table_name, game_id, home, away)
