-- uses: team_games
SELECT * FROM team_games QUALIFY year >= max(year) OVER () - 10
