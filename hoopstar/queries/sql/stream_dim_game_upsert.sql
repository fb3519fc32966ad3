-- uses: game_versions
SELECT game_id, game_date, date_key, game_status_id, game_status_text, update_id
FROM game_versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY game_id ORDER BY revised_at DESC NULLS LAST, update_id DESC
)
