-- The seven foreign keys of the warehouse.
SELECT * FROM (VALUES
    ('game.team_id_home', 'team.team_id'),
    ('game.team_id_away', 'team.team_id'),
    ('other_stats.team_id_home', 'team.team_id'),
    ('other_stats.team_id_away', 'team.team_id'),
    ('common_player_info.team_id', 'team.team_id'),
    ('common_player_info.player_id', 'player.player_id'),
    ('game_summary.game_id', 'game.game_id')
) AS links (child, parent)
