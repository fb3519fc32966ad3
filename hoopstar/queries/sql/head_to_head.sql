-- uses: game_sides
SELECT team_id, opponent_id, count(*) AS meetings, count(*) FILTER (side = 'HOME') AS home_meetings,
    count(*) FILTER (pts > opp_pts) AS wins, count(*) FILTER (pts < opp_pts) AS losses,
    count(*) FILTER (pts = opp_pts) AS draws, avg(pts) AS avg_pts, avg(opp_pts) AS avg_opp_pts,
    max(game_date)::DATE AS last_met
FROM game_sides
WHERE team_id <> opponent_id AND pts IS NOT NULL AND opp_pts IS NOT NULL
GROUP BY ALL
