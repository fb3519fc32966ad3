SELECT update_id, delivery_no, revised_at, game_id, @time(game_date_est)::DATE AS game_date,
    game_status_id, @text(game_status_text) AS game_status_text
FROM summary_updates
