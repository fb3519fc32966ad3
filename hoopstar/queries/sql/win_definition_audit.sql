-- uses: game_sides
SELECT season_id, count(*) AS sides, count(*) FILTER (win) AS flag_wins,
    count(*) FILTER (pts > opp_pts) AS score_wins,
    count(*) FILTER (coalesce(pts = opp_pts, true)) AS undecided,
    count(*) FILTER (win AND pts < opp_pts) AS flagged_losses,
    count(*) FILTER (NOT win AND pts > opp_pts) AS unflagged_wins
FROM game_sides
WHERE season_id IS NOT NULL
GROUP BY season_id
