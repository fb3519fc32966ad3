-- uses: team_scorecard, team_age
SELECT * REPLACE (@real(correlation) AS correlation)
FROM (
    SELECT team_id, first_year, age, winrate, corr(age, winrate) OVER () AS correlation
    FROM team_scorecard JOIN team_age USING (team_id)
)
