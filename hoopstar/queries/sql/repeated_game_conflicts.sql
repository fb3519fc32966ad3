-- uses: clean_games
SELECT column_name, count(*) AS repeated_keys, count(*) FILTER (variants > 1) AS conflicting_keys
FROM (
    SELECT game_id, column_name, count(DISTINCT [value]) AS variants
    FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_games WHERE game_id IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (game_id))))
    GROUP BY ALL
    HAVING count(*) > 1
)
GROUP BY column_name
