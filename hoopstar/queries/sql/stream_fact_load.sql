-- uses: game_sides, dim_game, dim_team
SELECT game_id, side, @league_team(s.team_id) AS team_id, date_key, pts,
    CASE WHEN date_key IS NULL THEN 'no_game' WHEN t.team_id IS NULL THEN 'no_team'
        ELSE 'loaded' END AS outcome
FROM game_sides s
LEFT JOIN dim_game USING (game_id)
LEFT JOIN dim_team t ON t.team_id = @league_team(s.team_id)
