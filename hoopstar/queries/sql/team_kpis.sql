-- uses: fact_with_win
SELECT team_id, year(game_date)::INT AS year, count(*) AS team_games, avg(pts) AS avg_pts,
    avg(opp_pts) AS avg_opp_pts, avg(oreb + dreb) AS avg_reb, avg(ast) AS avg_ast,
    sum(fgm) FILTER (fga IS NOT NULL) / nullif(sum(fga) FILTER (fgm IS NOT NULL), 0) AS fg_rate,
    avg(win) AS winrate
FROM fact_with_win
GROUP BY ALL
