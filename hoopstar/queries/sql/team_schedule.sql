-- Each team's dated games in order, repeats counting once.
-- uses: team_games
SELECT team_id, game_id, min(game_date) AS game_date, bool_or(win) AS win, max(pts) AS pts,
    row_number() OVER (PARTITION BY team_id ORDER BY min(game_date), game_id) AS game_no
FROM team_games
WHERE team_id IS NOT NULL AND game_id IS NOT NULL AND game_date IS NOT NULL
GROUP BY team_id, game_id
