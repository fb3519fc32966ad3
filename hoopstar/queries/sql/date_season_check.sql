-- uses: clean_games, clean_summaries
SELECT *, year(game_date) - season AS years_off
FROM (
    SELECT 'game' AS table_name, game_id, game_date::DATE AS game_date,
        abs(season_id % 10000) AS season
    FROM clean_games
    UNION ALL
    SELECT 'game_summary', game_id, game_date_est::DATE, season FROM clean_summaries
)
WHERE years_off NOT IN (0, 1)
