-- uses: clean_other_stats
SELECT game_id, league_id, lead_changes, times_tied, COLUMNS('(.*)_home$') AS '\1', 'home' AS venue
FROM clean_other_stats
UNION ALL
SELECT game_id, league_id, lead_changes, times_tied, COLUMNS('(.*)_away$') AS '\1', 'away' AS venue
FROM clean_other_stats
