-- uses: team_games
SELECT year, count(*) AS sides, avg(pts) AS avg_pts
FROM team_games
WHERE year IS NOT NULL
GROUP BY year
