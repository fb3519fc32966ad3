-- uses: key_values, dim_team
WITH used AS (
    SELECT name AS origin, value AS stored, @league_team(value) AS repaired
    FROM key_values WHERE contains(name, '.team_id_')
)
SELECT 'raw' AS stage, origin, stored AS team_id, count(*) AS n
FROM used ANTI JOIN team_raw ON id = stored GROUP BY ALL
UNION ALL
SELECT 'repaired', origin, repaired, count(*)
FROM used ANTI JOIN dim_team ON team_id = repaired GROUP BY ALL
