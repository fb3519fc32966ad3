-- Both sides of every game, each with its own columns and the opponent's id and points.
-- uses: clean_games
SELECT *, wl IS NOT DISTINCT FROM 'W' AS win
FROM (
    SELECT game_id, game_date, season_id, 'HOME' AS side, COLUMNS('(.*)_home$') AS '\1',
        team_id_away AS opponent_id, pts_away AS opp_pts
    FROM clean_games
    UNION ALL BY NAME
    SELECT game_id, game_date, season_id, 'AWAY' AS side, COLUMNS('(.*)_away$') AS '\1',
        team_id_home AS opponent_id, pts_home AS opp_pts
    FROM clean_games
)
