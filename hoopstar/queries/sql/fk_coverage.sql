-- uses: key_values, foreign_keys
SELECT child, parent, count(c.name) AS row_count, count(p.name) AS matched_rows,
    matched_rows / nullif(row_count, 0) AS coverage, coalesce(coverage >= 0.98, true) AS passed
FROM (
    SELECT * FROM foreign_keys
    UNION ALL SELECT 'other_stats.game_id', 'game.game_id'
    UNION ALL SELECT 'game.game_id', 'game_summary.game_id'
)
LEFT JOIN key_values c ON c.name = child
LEFT JOIN (SELECT DISTINCT * FROM key_values) p ON p.name = parent AND p.value = c.value
GROUP BY child, parent
