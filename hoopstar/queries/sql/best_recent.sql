-- uses: team_scorecard
SELECT (row_number() OVER (ORDER BY round(winrate_recent, 6) DESC NULLS LAST, team_id))::INT
    AS rank, team_id, full_name, abbreviation, winrate_recent, ppg
FROM team_scorecard
ORDER BY 1
LIMIT 10
