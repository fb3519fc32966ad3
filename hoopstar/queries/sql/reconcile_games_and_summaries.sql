-- uses: clean_games, clean_summaries
WITH g AS (
    SELECT game_id, count(*) AS n, max(game_date)::DATE AS day FROM clean_games GROUP BY ALL
), s AS (
    SELECT game_id, count(*) AS n, max(game_date_est)::DATE AS day FROM clean_summaries GROUP BY ALL
), agreeing AS (
    SELECT game_id FROM clean_games JOIN clean_summaries USING (game_id)
    WHERE team_id_home = home_team_id AND team_id_away = visitor_team_id
)
SELECT game_id, CASE
        WHEN s.n IS NULL THEN 'no_summary'
        WHEN g.n IS NULL THEN 'no_game'
        WHEN g.day IS NULL OR s.day IS NULL THEN 'no_date'
        WHEN g.day <> s.day THEN 'date_differs'
        WHEN agrees IS NULL THEN 'teams_differ'
        WHEN g.n > 1 OR s.n > 1 THEN 'repeated'
    END AS issue,
    coalesce(g.n, 0) AS game_rows, coalesce(s.n, 0) AS summary_rows,
    g.day AS game_date, s.day AS summary_date
FROM g FULL JOIN s USING (game_id)
LEFT JOIN (SELECT DISTINCT game_id AS agrees FROM agreeing) ON agrees = game_id
WHERE game_id IS NOT NULL AND issue IS NOT NULL
