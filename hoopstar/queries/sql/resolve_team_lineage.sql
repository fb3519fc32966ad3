-- uses: team_successors
WITH RECURSIVE walk AS (
    SELECT old_team_id, new_team_id AS reached, 1 AS hops FROM team_successors
    UNION ALL
    SELECT w.old_team_id, s.new_team_id, hops + 1
    FROM walk w JOIN team_successors s ON s.old_team_id = w.reached
    WHERE hops <= (SELECT count(*) FROM team_successors)
), ends AS (
    SELECT * FROM walk WHERE reached NOT IN (SELECT old_team_id FROM team_successors)
)
SELECT old_team_id, reached AS current_team_id, hops,
    CASE WHEN reached IS NULL THEN 'loop' WHEN id IS NULL THEN 'unlisted' ELSE 'listed' END
        AS status,
    (SELECT count(*) FROM game_raw WHERE team_id_home = s.old_team_id)
        + (SELECT count(*) FROM game_raw WHERE team_id_away = s.old_team_id) AS game_sides
FROM team_successors s
LEFT JOIN ends USING (old_team_id)
LEFT JOIN team_raw ON id = reached
