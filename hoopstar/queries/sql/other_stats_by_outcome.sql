-- uses: fact_team_game, clean_games
SELECT team_id, if(venue = 'home', home > away, away > home) AS won, count(*) AS sides,
    avg(pts_paint) AS avg_paint, avg(pts_2nd_chance) AS avg_2nd_chance,
    avg(pts_fb) AS avg_fast_break, avg(pts_off_to) AS avg_off_turnovers
FROM fact_team_game
JOIN (
    SELECT game_id, max(pts_home) AS home, max(pts_away) AS away FROM clean_games GROUP BY ALL
) USING (game_id)
WHERE home <> away AND team_id IS NOT NULL
GROUP BY ALL
