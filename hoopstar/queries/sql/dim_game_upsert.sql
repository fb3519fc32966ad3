-- uses: game_versions
SELECT game_id, game_date, date_key, game_status_id, game_status_text, delivery_no AS last_delivery
FROM game_versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY game_id ORDER BY delivery_no DESC NULLS LAST, update_id DESC
)
