-- uses: game_sides
SELECT game_id, game_date, season_id, team_id, pts, win, fg_pct, tov,
    (side = 'HOME')::INT AS is_home, year(game_date)::INT AS year
FROM game_sides
WHERE pts IS NOT NULL
