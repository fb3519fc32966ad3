-- The first state of each game in the dimension, and every accepted revision of it.
-- uses: dim_game, clean_updates
SELECT * FROM dim_game
UNION ALL BY NAME
SELECT *, strftime(game_date, '%Y%m%d')::INT AS date_key
FROM clean_updates
WHERE game_id IS NOT NULL AND game_date IS NOT NULL
