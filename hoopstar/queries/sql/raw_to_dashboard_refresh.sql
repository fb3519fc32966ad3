-- uses: listed_sides, dim_game_upsert
SELECT team_id, year(game_date)::INT AS year, month(game_date)::INT AS month,
    count(*) AS team_games, count(*) FILTER (win = 1) AS wins, count(*) FILTER (win = 0) AS losses,
    avg(pts) AS avg_pts, avg(opp_pts) AS avg_opp_pts
FROM listed_sides JOIN dim_game_upsert USING (game_id)
GROUP BY ALL
