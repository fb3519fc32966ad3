-- uses: team_metrics, points_allowed, team_momentum, clean_teams
WITH eligible AS (
    SELECT team_id, full_name, abbreviation, games, m.winrate, ppg, fg_pct, tov, opp_pts,
        winrate_recent, momentum, ppg_std, win_std
    FROM team_metrics m
    JOIN points_allowed USING (team_id)
    JOIN team_momentum USING (team_id)
    JOIN clean_teams USING (team_id)
    WHERE games > 10 AND full_name IS NOT NULL AND abbreviation IS NOT NULL
        AND fg_pct IS NOT NULL AND tov IS NOT NULL
), scored AS (
    SELECT *, (@scaled(ppg_std) + @scaled(win_std)) / 2 AS consistency,
        0.4 * @scaled(winrate) + 0.2 * @scaled(momentum) + 0.2 * @scaled(fg_pct)
            + 0.1 * (1 - @scaled(opp_pts)) + 0.1 * (1 - consistency) AS performance_score
    FROM eligible
)
SELECT *,
    (row_number() OVER (ORDER BY round(performance_score, 6) DESC NULLS LAST, team_id))::INT AS rank
FROM scored
