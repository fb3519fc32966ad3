-- uses: team_scorecard
SELECT team_id, full_name, fg_pct - tov / 100 AS off_eff, -opp_pts AS def_eff FROM team_scorecard
