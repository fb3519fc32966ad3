-- uses: fact_game_team
SELECT (row_number() OVER (ORDER BY game_id, side, team_id, pts NULLS FIRST))::INT AS rank,
    game_id, game_date, team_id, side, pts, count(*) OVER () AS total_invalid
FROM fact_game_team
WHERE coalesce(pts < 0, true)
QUALIFY rank <= 20
