-- uses: clean_games, team_successors
SELECT game_id, season_id, g.team_id_home AS raw_team_id_home, g.team_id_away AS raw_team_id_away,
    coalesce(h.new_team_id, g.team_id_home) AS team_id_home,
    coalesce(a.new_team_id, g.team_id_away) AS team_id_away
FROM clean_games g
LEFT JOIN team_successors h ON h.old_team_id = g.team_id_home
LEFT JOIN team_successors a ON a.old_team_id = g.team_id_away
