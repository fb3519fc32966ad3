-- uses: fact_team_game, dim_game
SELECT game_id, game_date, date_key, @league_team(team_id) AS team_id, upper(venue) AS side,
    team_turnovers AS turnovers, team_rebounds AS rebounds, pts_off_to AS pts_off_turnovers
FROM fact_team_game JOIN dim_game USING (game_id)
