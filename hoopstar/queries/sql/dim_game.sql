-- uses: clean_summaries
SELECT game_id, game_date_est::DATE AS game_date, strftime(game_date, '%Y%m%d')::INT AS date_key,
    game_status_id, game_status_text
FROM clean_summaries
WHERE game_id IS NOT NULL AND game_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY game_id
    ORDER BY game_date DESC, game_status_id DESC NULLS LAST, game_status_text DESC NULLS LAST
)
