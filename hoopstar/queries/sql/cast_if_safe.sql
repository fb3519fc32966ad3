-- uses: key_values
WITH tried AS (
    SELECT wanted, target_type, 'bigint' AS stored_type,
        count(value) FILTER (target_type = 'int' AND try_cast(value AS INT) IS NULL) AS bad_values
    FROM (VALUES
        ('team.team_id', 'int'), ('player.player_id', 'int'),
        ('common_player_info.player_id', 'int'),
        ('game.game_id', 'bigint'), ('game.team_id_home', 'int'), ('game.team_id_away', 'int'),
        ('other_stats.game_id', 'bigint'),
        ('other_stats.team_id_home', 'int'), ('other_stats.team_id_away', 'int')
    ) AS targets (wanted, target_type)
    LEFT JOIN key_values ON name = wanted
    GROUP BY ALL
    UNION ALL
    SELECT 'game_summary.game_date_est', 'date', 'string',
        count(game_date_est) - count(@time(game_date_est))
    FROM game_summary_raw
)
SELECT split_part(wanted, '.', 1) AS table_name, split_part(wanted, '.', 2) AS column_name,
    target_type, bad_values, bad_values = 0 AS converted,
    if(bad_values = 0, target_type, stored_type) AS final_type
FROM tried
