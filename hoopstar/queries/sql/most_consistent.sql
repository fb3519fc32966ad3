-- uses: team_scorecard
SELECT (row_number() OVER (ORDER BY round(consistency, 6) NULLS LAST, team_id))::INT AS rank,
    team_id, full_name, ppg_std, win_std, consistency
FROM team_scorecard
ORDER BY 1
LIMIT 10
