-- uses: team_games
SELECT team_id, min(year) AS first_year, (SELECT max(year) FROM team_games) - min(year) AS age
FROM team_games
WHERE team_id IS NOT NULL
GROUP BY team_id
