-- uses: team_scorecard
SELECT rank, team_id, full_name, abbreviation, winrate, ppg, performance_score
FROM team_scorecard
WHERE rank <= 10
