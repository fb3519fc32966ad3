-- uses: team_games
SELECT team_id, avg(win::INT) AS winrate, count(*) FILTER (recent) AS recent_sides,
    avg(win::INT) FILTER (recent) AS winrate_recent, winrate_recent - winrate AS momentum
FROM (SELECT *, year >= max(year) OVER () - 10 AS recent FROM team_games)
WHERE team_id IS NOT NULL
GROUP BY team_id
