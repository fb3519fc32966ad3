-- uses: listed_sides, dim_game
SELECT game_id, game_date, date_key, s.* EXCLUDE (game_id)
FROM listed_sides s JOIN dim_game USING (game_id)
