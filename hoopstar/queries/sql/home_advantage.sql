-- uses: team_games, clean_teams
SELECT (row_number() OVER (ORDER BY round(home_edge, 6) DESC NULLS LAST, team_id))::INT AS rank, *
FROM (
    SELECT team_id, full_name, avg(win::INT) FILTER (is_home = 1) AS home_wr,
        avg(win::INT) FILTER (is_home = 0) AS away_wr, home_wr - away_wr AS home_edge
    FROM team_games JOIN clean_teams USING (team_id)
    WHERE full_name IS NOT NULL
    GROUP BY team_id, full_name
)
ORDER BY 1
LIMIT 10
