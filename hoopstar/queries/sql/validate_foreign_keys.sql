-- uses: key_values, foreign_keys
SELECT child, parent, count(c.name) - count(p.name) AS unmatched_rows, unmatched_rows = 0 AS passed
FROM foreign_keys
LEFT JOIN key_values c ON c.name = child
LEFT JOIN (SELECT DISTINCT * FROM key_values) p
    ON c.name IS NOT NULL AND p.name = parent AND p.value IS NOT DISTINCT FROM c.value
GROUP BY child, parent
UNION ALL
SELECT 'player.team_id', 'team.team_id', NULL, false
