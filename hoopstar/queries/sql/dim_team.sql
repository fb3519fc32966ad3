-- uses: clean_teams
SELECT * FROM clean_teams
UNION ALL BY NAME
SELECT 0 AS team_id, 'Unknown Team' AS full_name, 'UNK' AS abbreviation, 'N/A' AS city
WHERE 0 NOT IN (SELECT id FROM team_raw)
