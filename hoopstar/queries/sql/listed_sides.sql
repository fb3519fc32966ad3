-- The sides whose repaired team is in the dimension, with the result by the score.
-- uses: game_sides, dim_team
WITH sides AS (
    SELECT game_id, @league_team(s.team_id) AS team_id, side, team_abbreviation AS team_abbr,
        team_name, pts, fgm, fga, fg3m, ftm, fta, oreb, dreb, ast, tov, blk, stl, plus_minus
    FROM game_sides s
    WHERE @league_team(s.team_id) IN (SELECT team_id FROM dim_team)
)
SELECT s.*, o.pts AS opp_pts, (nullif(s.pts, o.pts) > o.pts)::INT AS win
FROM sides s
LEFT JOIN (SELECT game_id, side, max(pts) AS pts FROM sides GROUP BY ALL) o
    ON o.game_id = s.game_id AND o.side <> s.side
