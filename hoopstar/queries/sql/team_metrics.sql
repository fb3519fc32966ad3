-- uses: team_games
SELECT team_id, count(DISTINCT game_id) AS games, avg(win::INT) AS winrate, avg(pts) AS ppg,
    avg(fg_pct) AS fg_pct, avg(tov) AS tov, stddev_samp(pts) AS ppg_std,
    stddev_samp(win::INT) AS win_std
FROM team_games
WHERE team_id IS NOT NULL
GROUP BY team_id
