-- uses: key_values, key_audit, foreign_keys
WITH repaired AS (
    SELECT name, CASE
        WHEN contains(name, '.team_id_') THEN @league_team(value)
        WHEN name = 'common_player_info.team_id' THEN coalesce(id, 0)
        ELSE value END AS value
    FROM key_values LEFT JOIN team_raw ON id = value
    UNION ALL SELECT 'team.team_id', 0
)
SELECT 'PK' AS kind, table_name, key_column AS column_name, NULL::VARCHAR AS ref_table,
    surplus_rows AS violations, surplus_rows = 0 AS holds
FROM key_audit
UNION ALL
SELECT 'FK', split_part(child, '.', 1), split_part(child, '.', 2), split_part(parent, '.', 1),
    count(c.value) - count(p.value) AS violations, violations = 0
FROM foreign_keys
LEFT JOIN repaired c ON c.name = child
LEFT JOIN (SELECT DISTINCT * FROM repaired) p ON p.name = parent AND p.value = c.value
GROUP BY child, parent
