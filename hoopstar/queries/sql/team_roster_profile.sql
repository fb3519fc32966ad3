-- uses: normalize_player_info, dim_team
SELECT t.team_id, t.full_name, count(DISTINCT player_id) AS players,
    count(DISTINCT player_id) FILTER (player_id IN (SELECT id FROM player_raw WHERE is_active = 1))
        AS active_players,
    count(DISTINCT player_id) FILTER (NOT EXISTS (FROM player_raw r WHERE r.id = player_id))
        AS unlisted_players,
    avg(weight) AS avg_weight, avg(season_exp) AS avg_season_exp
FROM normalize_player_info p
LEFT JOIN team_raw listed ON listed.id = p.team_id
JOIN dim_team t ON t.team_id = coalesce(listed.id, 0)
GROUP BY t.team_id, t.full_name
