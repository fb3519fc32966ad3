-- uses: key_values, foreign_keys
SELECT child AS origin, count(name) AS row_count, count(name) - count(id) AS orphans_before,
    count(name) FILTER (@league_team(value) = 0) AS unknown_after,
    count(name) FILTER (@league_team(value) <> 0 AND id IS NULL) AS orphans_after
FROM foreign_keys
LEFT JOIN key_values ON name = child
LEFT JOIN team_raw ON id = value
WHERE contains(child, '.team_id_')
GROUP BY child
