-- uses: clean_games
SELECT * FROM clean_games
