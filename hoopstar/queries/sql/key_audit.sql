-- uses: key_values
SELECT table_name, key_column, count(name) AS row_count, count(name) - count(value) AS null_keys,
    row_count - count(DISTINCT value) - (null_keys > 0)::INT AS duplicate_rows,
    row_count - count(DISTINCT value) AS surplus_rows,
    null_keys = 0 AND duplicate_rows = 0 AND surplus_rows = 0 AS passed
FROM (VALUES
    ('team', 'team_id'), ('player', 'player_id'), ('common_player_info', 'player_id'),
    ('game', 'game_id'), ('game_summary', 'game_id'), ('other_stats', 'game_id')
) AS candidates (table_name, key_column)
LEFT JOIN key_values ON name = table_name || '.' || key_column
GROUP BY table_name, key_column
