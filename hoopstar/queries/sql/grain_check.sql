-- uses: fact_game_team
SELECT game_id, count(*) AS fact_rows, count(*) FILTER (side = 'HOME') AS home_rows,
    count(*) FILTER (side = 'AWAY') AS away_rows
FROM fact_game_team
GROUP BY game_id
HAVING fact_rows <> 2
