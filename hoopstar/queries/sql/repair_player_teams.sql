-- uses: normalize_player_info
SELECT player_id, p.team_id AS raw_team_id, coalesce(id, 0) AS team_id
FROM normalize_player_info p LEFT JOIN team_raw ON id = p.team_id
