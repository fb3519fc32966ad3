-- uses: dim_team, dim_date, dim_game, fact_game_team, fact_other_stats_team, fact_with_win
WITH per_key AS (
    SELECT table_name, key, count(*) AS n, count(*) FILTER (team_id = 0) AS unknown_rows,
        count(*) FILTER (team_id NOT IN (SELECT team_id FROM dim_team)) AS orphans
    FROM (
        SELECT 'dim_team', team_id, NULL FROM dim_team
        UNION ALL SELECT 'dim_date', date_key, NULL FROM dim_date
        UNION ALL SELECT 'dim_game', game_id, NULL FROM dim_game
        UNION ALL SELECT 'fact_game_team', game_id, team_id FROM fact_game_team
        UNION ALL SELECT 'fact_other_stats_team', game_id, team_id FROM fact_other_stats_team
        UNION ALL SELECT 'fact_with_win', game_id, team_id FROM fact_with_win
    ) AS star (table_name, key, team_id)
    GROUP BY table_name, key
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(key) AS distinct_keys,
    count(*) FILTER (n <> grain) AS grain_faults,
    if(grain = 2, coalesce(sum(unknown_rows), 0), NULL)::BIGINT AS unknown_team_rows,
    if(grain = 2, coalesce(sum(orphans), 0), NULL)::BIGINT AS orphan_rows
FROM (VALUES
    ('dim_team', 1), ('dim_date', 1), ('dim_game', 1),
    ('fact_game_team', 2), ('fact_other_stats_team', 2), ('fact_with_win', 2)
) AS grains (table_name, grain)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name, grain
