-- The rows of each game, and the fewest nulls in any of them.
-- uses: clean_games
SELECT game_id, count(*) AS copies, min(nulls)::INT AS null_count
FROM (SELECT game_id, 55 - list_count([UNPACK(COLUMNS(*)::VARCHAR)]) AS nulls FROM clean_games)
WHERE game_id IS NOT NULL
GROUP BY game_id
