-- uses: game_sides
SELECT team_id, count(opp_pts) AS scored_games, avg(opp_pts) AS opp_pts
FROM game_sides
WHERE team_id IS NOT NULL
GROUP BY team_id
