SELECT old_team_id, min(new_team_id) AS new_team_id
FROM team_xref
WHERE old_team_id <> new_team_id
GROUP BY old_team_id
