SELECT @whole(gameid) AS game_id, @whole(teamid) AS team_id, @time(fecha) AS fecha,
    @text(wl) AS wl, @number(pts) AS pts, @number(fg_pct) AS fg_pct,
    @whole(video_available) AS video_available, @time(updated_dt) AS updated_dt,
    @text(remark) AS remark
FROM score_sheet_raw
WHERE list_count([UNPACK(COLUMNS(*)::VARCHAR)]) > 0
