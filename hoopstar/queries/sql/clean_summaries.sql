SELECT * REPLACE (
    @time(game_date_est) AS game_date_est,
    @real(game_sequence) AS game_sequence,
    @text(game_status_text) AS game_status_text,
    @text(gamecode) AS gamecode,
    @text(live_period_time_bcast) AS live_period_time_bcast,
    @text(notes) AS notes
)
FROM game_summary_raw
WHERE list_count([UNPACK(COLUMNS(*)::VARCHAR)]) > 0
