-- Every value in the key columns of the six curated tables.
-- uses: clean_teams, clean_players, normalize_player_info
-- uses: clean_games, clean_summaries, clean_other_stats
SELECT 'team.team_id' AS name, team_id AS value FROM clean_teams
UNION ALL SELECT 'player.player_id', player_id FROM clean_players
UNION ALL SELECT 'common_player_info.player_id', player_id FROM normalize_player_info
UNION ALL SELECT 'common_player_info.team_id', team_id FROM normalize_player_info
UNION ALL SELECT 'game.game_id', game_id FROM clean_games
UNION ALL SELECT 'game.team_id_home', team_id_home FROM clean_games
UNION ALL SELECT 'game.team_id_away', team_id_away FROM clean_games
UNION ALL SELECT 'game_summary.game_id', game_id FROM clean_summaries
UNION ALL SELECT 'other_stats.game_id', game_id FROM clean_other_stats
UNION ALL SELECT 'other_stats.team_id_home', team_id_home FROM clean_other_stats
UNION ALL SELECT 'other_stats.team_id_away', team_id_away FROM clean_other_stats
