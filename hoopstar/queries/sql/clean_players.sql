SELECT id AS player_id, @text(full_name) AS full_name, @text(first_name) AS first_name,
    @text(last_name) AS last_name, is_active
FROM player_raw
WHERE list_count([UNPACK(COLUMNS(*)::VARCHAR)]) > 0
