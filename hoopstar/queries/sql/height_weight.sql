-- uses: player_builds
SELECT player_id, height, height_inches, weight
FROM player_builds
WHERE height IS NOT NULL AND weight IS NOT NULL
