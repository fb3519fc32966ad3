-- uses: team_games
SELECT season_id, team_id, count(*) AS games, count(*) FILTER (win) AS wins,
    wins / games AS winrate, avg(pts) AS ppg
FROM (
    SELECT season_id, team_id, game_id, bool_or(win) AS win, max(pts) AS pts
    FROM team_games
    WHERE season_id IS NOT NULL AND team_id IS NOT NULL AND game_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY season_id, team_id
